"""Models trained on page views and edits, each with its own evaluation metric."""
