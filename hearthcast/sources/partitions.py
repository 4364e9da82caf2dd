"""Stored tables that are updated in place, part by part.

A table is divided by the values of one column, such as the year. A small manifest
names, for each part, the folder of its current version, a fingerprint of its
rows and the versions of the stored parts it was made from. An update writes
only parts whose rows differ, then replaces the manifest in one step. Readers see
the table before the update or after it, and a run that was stopped part-way is
made good by the next one, because parts made from older versions are known.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthcast.sources.stages import POINTER, StageStore, _read_text


class PartitionedStage:
    """One table of ``store``, divided by the whole numbers in column ``by``."""

    def __init__(self, store: StageStore, stage: str, by: str):
        self.store, self.stage, self.by = store, stage, by

    def _manifest(self) -> dict:
        text = _read_text(self.store.spark, f"{self.store.path(self.stage)}/{POINTER}")
        return json.loads(text) if text else {"schema": None, "parts": {}}

    def exists(self) -> bool:
        return self._manifest()["schema"] is not None

    def versions(self) -> dict[int, str]:
        """The folder of each part's current version."""
        return {int(v): p["folder"] for v, p in self._manifest()["parts"].items() if p["folder"]}

    def stale(self, made_from: dict[int, str]) -> list[int]:
        """Parts that were made from other versions than ``made_from`` names, or not made yet."""
        parts = self._manifest()["parts"]
        return sorted(v for v, source in made_from.items() if parts.get(str(v), {}).get("made_from") != source)

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The table, or only some of its ``parts``; files of the others are not opened."""
        manifest = self._manifest()
        if manifest["schema"] is None:
            raise FileNotFoundError(f"table '{self.stage}' has not been written under {self.store.root}")
        schema = StructType.fromJson(manifest["schema"])
        folders = [f for v, f in self.versions().items() if parts is None or v in parts]
        if not folders:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*(f"{self.store.path(self.stage)}/{f}" for f in folders))

    def update(self, rows: DataFrame, order: str, made_from: dict[int, str] | None = None) -> list[int]:
        """Replace parts by ``rows`` and return those that were written, because their rows differ.

        The parts are those of ``made_from``, which notes what they were made from, or else all that occur in
        ``rows``; other parts stay. ``order`` is a column that spreads a large part over several files.
        """
        # A sum, unlike an exclusive or, also sees rows that repeat.
        content = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
        found = rows.groupBy(self.by).agg(F.concat_ws(":", F.count(F.lit(1)), content)).collect()  # a row per part
        prints, manifest = dict(map(tuple, found)), self._manifest()
        parts, written, before = manifest["parts"], [], json.dumps(manifest)
        for value in made_from or prints:
            old = parts.get(str(value), {"folder": None, "print": None})
            if prints.get(value) != old["print"]:
                written.append(value)
            parts[str(value)] = {**old, "print": prints.get(value), "made_from": (made_from or {}).get(value)}
        full = [v for v in written if v in prints]
        if full:
            version, folder = self.store.new_version(self.stage)
            # Each part goes to its share of the shuffle partitions, so a large one isn't one task's work.
            share = max(1, int(self.store.spark.conf.get("spark.sql.shuffle.partitions")) // len(full))
            chosen = rows.where(F.col(self.by).isin(full)).withColumn("part", F.col(self.by))
            spread = chosen.repartition(F.col("part"), F.pmod(F.xxhash64(order), F.lit(share)))
            spread.write.partitionBy("part").parquet(folder)
        for value in written:
            parts[str(value)]["folder"] = f"{version}/part={value}" if value in prints else None
        manifest["schema"] = manifest["schema"] or json.loads(rows.schema.json())
        if json.dumps(manifest) != before:
            self.store.commit(self.stage, json.dumps(manifest))
        return sorted(written)
