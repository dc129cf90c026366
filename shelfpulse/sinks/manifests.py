"""Manifests that list a table's current data folders, committed with each batch."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from shelfpulse.sinks import files

Partition = tuple[int | None, ...]

# Parquet readers ignore files whose names start with an underscore.
_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class Manifest:
    """A mapping from each partition to the batch numbers that contain its current rows."""

    batches: Mapping[Partition, list[int]] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        entries = json.loads(files.read_text(spark, f"{folder}/{_MANIFEST_FILE}"))
        return cls(
            {
                tuple(partition): [
                    number for bounds in ranges for number in range(*bounds)
                ]
                for partition, ranges in entries
            }
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the manifest, encoding batch numbers as ranges to keep it small across appends."""
        entries = [
            (partition, _group_consecutive(numbers))
            for partition, numbers in self.batches.items()
        ]
        files.write_text(spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(entries))

    def only(self, partitions: Iterable[Partition]) -> "Manifest":
        return Manifest(
            {key: self.batches[key] for key in self.batches.keys() & partitions}
        )

    def without(self, other: "Manifest") -> "Manifest":
        remaining = {
            partition: sorted(set(numbers).difference(other.batches.get(partition, ())))
            for partition, numbers in self.batches.items()
        }
        return Manifest(
            {partition: numbers for partition, numbers in remaining.items() if numbers}
        )

    def with_batch(
        self, batch_number: int, partitions: Iterable[Partition]
    ) -> "Manifest":
        updates = {
            key: [*self.batches.get(key, ()), batch_number] for key in partitions
        }
        return Manifest({**self.batches, **updates})


def has_manifest(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/{_MANIFEST_FILE}")


def _group_consecutive(numbers: Iterable[int]) -> list[list[int]]:
    ranges = []
    for number in numbers:
        if ranges and ranges[-1][1] == number:
            ranges[-1][1] += 1
        else:
            ranges.append([number, number + 1])
    return ranges
