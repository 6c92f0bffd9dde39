"""The directory of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979).

The leading ``depth`` bits of a key select a directory slot, which points to a bucket. An oversized bucket is split
on the next bit; if its local depth already equals the global depth, the directory doubles first. A bucket that
cannot be split usefully, because it holds duplicates of a single key, gets overflow pages instead.
"""

import math
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, shiftright

KEY_BITS = 63


class Bucket(NamedTuple):
    """The range of keys whose leading ``depth`` bits are ``prefix``."""

    depth: int
    prefix: int


@dataclass
class Directory:
    """Maps ``2 ** depth`` slots to buckets. ``pages`` holds the page counts of buckets with overflow pages."""

    depth: int = 0
    slots: list[Bucket] = field(default_factory=lambda: [Bucket(0, 0)])
    pages: dict[Bucket, int] = field(default_factory=dict)

    @classmethod
    def grow(cls, row_sizes: DataFrame, page_bytes: int, max_depth: int) -> Self:
        """Build a directory by splitting buckets until the rows in ``row_sizes`` (``key``, ``bytes``) fit their pages.

        A single job finds every prefix that exceeds ``page_bytes``. Only those prefixes, fewer than
        ``2 ** (max_depth + 1)``, are collected to the driver.
        """
        total_bytes = F.sum("bytes").alias("bytes")
        cell_sizes = row_sizes.groupBy(
            shiftright("key", KEY_BITS - max_depth).alias("cell")
        ).agg(total_bytes)
        prefixes = array(
            *(shiftright("cell", max_depth - depth) for depth in range(max_depth + 1))
        )
        oversized = (
            cell_sizes.select("*", posexplode(prefixes).alias("depth", "prefix"))
            .groupBy("depth", "prefix")
            .agg(total_bytes, (F.min("cell") < F.max("cell")).alias("divisible"))
            .filter(col("bytes") > page_bytes)
        )
        directory = cls()
        for depth, prefix, bucket_bytes, is_splittable in sorted(oversized.collect()):
            if (bucket := Bucket(depth, prefix)) not in directory:
                continue
            if is_splittable:
                directory.split(bucket)
            else:
                directory.pages[bucket] = math.ceil(bucket_bytes / page_bytes)
        return directory

    def __contains__(self, bucket: Bucket) -> bool:
        return (
            bucket.depth <= self.depth
            and self.slots[bucket.prefix << self.depth - bucket.depth] == bucket
        )

    def split(self, bucket: Bucket) -> None:
        """Split ``bucket`` in two, doubling the directory if necessary."""
        if bucket.depth == self.depth:
            self.slots = [slot for slot in self.slots for _ in range(2)]
            self.depth += 1
        num_slots = 1 << self.depth - bucket.depth - 1
        for prefix in (2 * bucket.prefix, 2 * bucket.prefix + 1):
            self.slots[prefix * num_slots : (prefix + 1) * num_slots] = [
                Bucket(bucket.depth + 1, prefix)
            ] * num_slots

    def records(self) -> list[dict]:
        """Return each bucket's slot range and page range, in key order."""
        records, first_page = [], 0
        for bucket in dict.fromkeys(self.slots):
            num_slots = 1 << self.depth - bucket.depth
            num_pages = self.pages.get(bucket, 1)
            slot_range = {"first_slot": bucket.prefix * num_slots, "slots": num_slots}
            records.append(slot_range | {"first_page": first_page, "pages": num_pages})
            first_page += num_pages
        return records
