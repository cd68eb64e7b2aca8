"""Snapshot reads of a warehouse as of a given commit."""

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.dedupe import last_per_key
from forecourt.operators.joins import semi_join, anti_join
from forecourt.operators.sizing import estimate_size_bytes
from forecourt.session import large_table_bytes
from forecourt.storage.files import read_named_files
from forecourt.storage.layouts import Table


@dataclass
class Snapshot:
    """The warehouse state at one commit. Each entry in `outputs` lists the `runs` whose directories hold its data.

    Table entries also list the runs that wrote `changes`, whose rows supersede older rows with the same key.
    """

    spark: SparkSession
    root: str
    commit_no: int = 0
    outputs: dict[str, dict] = field(default_factory=dict)

    def table(self, name: str) -> Table:
        """Return the definition of a stored table."""
        if "key" not in self.outputs.get(name, {}):
            raise KeyError(f"{self.root} has no table {name!r}")
        return Table(name, self.outputs[name]["columns"], self.outputs[name]["key"])

    def notes(self, name: str) -> dict[str, str]:
        """Return the names and types of a table's row-level metadata columns."""
        fields = self.table(name).schema if name in self.outputs else []
        return {
            field.name: field.dataType.simpleString()
            for field in fields
            if field.name.startswith("_")
        }

    def table_names(self) -> list[str]:
        return sorted(name for name, entry in self.outputs.items() if "key" in entry)

    def stored(self, table: Table) -> DataFrame | None:
        """Return a table's current rows, or None if it has never been written."""
        return (
            _merge_changes(table, *self._layers(table))
            if table.name in self.outputs
            else None
        )

    def with_keys(self, table: Table, keys: DataFrame) -> DataFrame | None:
        """Like `stored`, but return only rows whose key appears in `keys`.

        Batches mostly update recent rows, which occupy a small fraction of a large table's files. Files
        are pruned by scanning just the key columns, so only matching files are fully read and shuffled.
        """
        if table.name not in self.outputs:
            return None

        def prune_files(layer: DataFrame) -> DataFrame:
            if estimate_size_bytes(layer) < large_table_bytes(self.spark):
                return layer
            matching_files = semi_join(
                layer.select(*table.key, "_metadata.file_path"),
                keys,
                table.key,
                null_safe=True,
            )
            pruned_df = read_named_files(matching_files, self.spark, layer.schema)
            return layer.limit(0) if pruned_df is None else pruned_df

        return semi_join(
            _merge_changes(table, *map(prune_files, self._layers(table))),
            keys,
            table.key,
            null_safe=True,
        )

    def highest_id(self, table: Table, column: str) -> int:
        """Return the maximum ID in a table's files, including superseded rows, or 0 if there is none."""
        if table.name not in self.outputs:
            return 0
        ids = reduce(
            DataFrame.union, [layer.select(column) for layer in self._layers(table)]
        )
        return ids.agg(F.max(column)).first()[0] or 0

    def read(self, table: Table | str) -> DataFrame:
        """Read a table's current rows, given its name or definition.

        A `Table` that has never been written yields an empty DataFrame, whereas an unknown name raises `KeyError`.
        """
        if isinstance(table, str):
            return self.read(self.table(table)).drop(*self.notes(table))
        df = self.stored(table)
        return table.empty(self.spark) if df is None else df

    def folder(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/run={run_id}"

    def folders(self, name: str) -> list[str]:
        """Return an output's active directories, oldest first."""
        entry = self.outputs.get(name, {})
        return [
            self.folder(name, run_id)
            for run_id in entry.get("runs", []) + entry.get("changes", [])
        ]

    def read_folder(self, name: str) -> DataFrame:
        """Read all committed data in a Parquet folder output, including its partition columns."""
        schema = StructType.fromJson(self.outputs[name]["schema"])
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*self.folders(name)).drop("run")

    def _layers(self, table: Table) -> list[DataFrame]:
        """Return a stored table's base rows, followed by its change records if it has any."""
        entry = self.outputs[table.name]
        layers = [self._parquet(table.name, table.columns, entry["runs"])]
        if entry["changes"]:
            columns = f"{table.columns}, _commit bigint, _deleted boolean"
            layers.append(self._parquet(table.name, columns, entry["changes"]))
        return layers

    def _parquet(self, name: str, columns: str, run_ids: list[str]) -> DataFrame:
        paths = [self.folder(name, run_id) for run_id in run_ids]
        return self.spark.read.schema(columns).parquet(*paths, recursiveFileLookup=True)


def _merge_changes(
    table: Table, base_df: DataFrame, changes: DataFrame | None = None
) -> DataFrame:
    if changes is None:
        return base_df
    latest = last_per_key(changes, table.key, ["_commit"]).where("NOT _deleted")
    return anti_join(base_df, changes, table.key, null_safe=True).unionByName(
        latest.select(*base_df.columns)
    )
