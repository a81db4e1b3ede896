"""Event writers for the edit archiver. Any object with `save` and `close` can act as a writer."""

import json
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.functions.json_fields import field_text
from pagetide.sinks.text import append_csv, append_ndjson
from pagetide.streaming.runner import MicroBatch


class EventWriter(Protocol):
    """Writer interface required by the archiver."""

    def save(self, events: DataFrame, batch: MicroBatch) -> None:
        """Write a micro-batch of complete events, with `event_json` ready for `json_fields`.

        After a restart, the last batch may be replayed with the same `batch.name`.
        """

    def close(self) -> None:
        """Release resources. Called once when the run ends, even if it fails."""


@dataclass(frozen=True)
class NdjsonWriter:
    """Appends events as NDJSON, writing each batch exactly once to its own folder under `path`."""

    path: str

    def save(self, events: DataFrame, batch: MicroBatch) -> None:
        write = partial(self.write_files, events)
        storage.publish_once(events.sparkSession, self.path, batch.name, write)

    def write_files(self, events: DataFrame, folder: str) -> None:
        append_ndjson(events, folder)

    def close(self) -> None:
        """No-op: no resources are held between batches."""


@dataclass(frozen=True)
class PerWikiWriter(NdjsonWriter):
    """Partitions each batch's events by wiki into `wiki=` folders."""

    def write_files(self, events: DataFrame, folder: str) -> None:
        wiki = field_text("wiki")
        # The partition value comes from the event, so hash any value that is not path-safe.
        is_path_safe = wiki.rlike(r"^[a-z0-9_-]{0,63}\z")
        append_ndjson(
            events, folder, wiki=F.when(is_path_safe, wiki).otherwise(F.sha2(wiki, 256))
        )


@dataclass(frozen=True)
class CsvWriter:
    """Appends the top-level fields named in `header` as CSV, writing each batch exactly once."""

    path: str
    header: Sequence[str]

    def save(self, events: DataFrame, batch: MicroBatch) -> None:
        write = partial(append_csv, events, header=self.header)
        storage.publish_once(events.sparkSession, self.path, batch.name, write)

    def close(self) -> None:
        """No-op: no resources are held between batches."""


@dataclass(frozen=True)
class PerEventWriter:
    """Adapts a client that writes one event at a time, such as a database or web service client.

    Each task creates a client with `connect`, passes each event to the client's `save` as a dict,
    then calls `close`. Tasks may be retried and batches replayed, so `save` should be idempotent.
    """

    connect: Callable[[], Any]

    def save(self, events: DataFrame, batch: MicroBatch) -> None:
        connect = self.connect

        def save_partition(rows: Iterable[Row]) -> None:
            with closing(connect()) as client:
                for row in rows:
                    client.save(json.loads(row.event_json))

        events.select("event_json").foreachPartition(save_partition)

    def close(self) -> None:
        """No-op: each task closes its own client."""
