"""Extracts the main text from web pages by classifying DOM nodes with boosted trees."""
