"""Read the commission warehouse from Parquet files or a relational database.

Both backends run the same SQL template. ``{table}`` is a placeholder for a source table, and
``{selected_runs}`` for the run keys selected by the batch.

Joins that directly follow ``FROM {table} alias`` and use only a subset of that table's keys can be
wrapped in the lines ``-- begin joins by key, key`` and ``-- end joins``. A backfill from files then
evaluates them once per distinct key combination. Their columns must be selected unqualified.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from string import Formatter
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.batch import Batch
from tallyard.catalog import Definition, Lookup
from tallyard.database import Database
from tallyard.operators.joins import skew_join
from tallyard.sources.files import read_table

SELECTED_RUNS = "selected_runs"


class _KeyJoins(NamedTuple):
    """A query's marked join block: SQL ``text`` that uses only ``keys`` of the base table."""

    table: str
    alias: str
    keys: list[str]
    text: str


class FileWarehouse:
    """Runs extracts on Spark. ``tables`` overrides stored tables, e.g. with a micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._tables = dict(tables or {})
        self._run_lists: dict[str, str] = {}
        self._lock = Lock()

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._data_dir, name)
        return self._tables[name]

    def current_rows(self, name: str, batch: Batch) -> DataFrame:
        """Filter a table to the batch's runs. The filter is pushed down to the scan."""
        return self.table(name).filter(f"run_key IN ({self._selected_runs(batch)})")

    def needed_rows(self, name: str, definition: Definition, batch: Batch) -> DataFrame:
        """Return the full table, or a pruned version if it is the query's lookup table."""
        lookup = definition.lookup
        is_lookup_table = lookup and lookup.table == name
        return self._narrowed(lookup, batch) if is_lookup_table else self.table(name)

    def extract(self, definition: Definition, batch: Batch) -> DataFrame:
        lookup = definition.lookup
        narrowed = {lookup.table: self._narrowed(lookup, batch)} if lookup else {}
        joins = _parse_key_joins(definition.query) if batch.all_runs else None
        if joins and self._keys_recur(joins, batch):
            return self._run_by_keys(definition.query, joins, batch, **narrowed)
        return self._run(definition.query, batch, **narrowed)

    def _keys_recur(self, joins: _KeyJoins, batch: Batch) -> bool:
        """Return whether :meth:`_run_by_keys` shuffles fewer rows than the original query.

        It saves one shuffle per row. In exchange, each key combination is shuffled once for
        deduplication, once per join key, and once to join back to the base table.
        """
        count_exprs = F.count("*"), F.approx_count_distinct(F.xxhash64(*joins.keys))
        row_count, distinct_count = (
            self.current_rows(joins.table, batch).agg(*count_exprs).first()
        )
        return row_count > distinct_count * (len(joins.keys) + 2)

    def _run_by_keys(
        self, query: str, joins: _KeyJoins, batch: Batch, **narrowed: DataFrame
    ) -> DataFrame:
        """Run a query, evaluating its marked joins once per distinct key combination.

        Key combinations repeat across runs. This way the wide rows are shuffled for a single join
        on the composite key instead of one join per key.
        """
        table, alias, keys, join_sql = joins
        keys_df = self.current_rows(table, batch).select(keys).distinct()
        aliased_keys = ", ".join(f"{alias}.{key} AS for_{key}" for key in keys)
        lookup_sql = (
            f"SELECT {aliased_keys}, * FROM {{combinations}} {alias}\n{join_sql}"
        )
        lookup_df = self._run(lookup_sql, batch, combinations=keys_df, **narrowed).drop(
            *keys
        )
        lookup_df = lookup_df.withColumnsRenamed({f"for_{key}": key for key in keys})
        joined_df = skew_join(self.current_rows(table, batch), lookup_df, keys)
        result_df = self._run(
            query.replace(join_sql, ""), batch, **{**narrowed, table: joined_df}
        )
        return result_df.select(*dict.fromkeys(result_df.columns))

    def _run(self, query: str, batch: Batch, **narrowed: DataFrame) -> DataFrame:
        query = _substitute_runs(query, self._selected_runs(batch))
        tables = {
            name: self.table(name) for name in _parse_table_names(query) - set(narrowed)
        }
        return self._spark.sql(query, **{**tables, **narrowed})

    def _selected_runs(self, batch: Batch) -> str:
        """Return the batch's run keys as SQL literals. There is about one run per month.

        Literals are pushed down to the Parquet scan, which skips the files and row groups of older
        runs. They also keep all extracts consistent if a run closes during a load.
        """
        condition = batch.run_condition
        with self._lock:
            if condition not in self._run_lists:
                runs_df = (
                    self.table("commission_runs").filter(condition).select("run_key")
                )
                key_literals = ", ".join(str(key) for (key,) in runs_df.collect())
                self._run_lists[condition] = key_literals or "NULL"
            return self._run_lists[condition]

    def _narrowed(self, lookup: Lookup, batch: Batch) -> DataFrame:
        """Prune a lookup table to the ranges containing the requested ids, one id range per run.

        Ranges are computed from two columns of the rows between the min and max requested id.
        As literal predicates, they exclude the rest of the wide history table from the scan and
        shuffle, no matter how old an individual requested row is.

        Every row is tested against every range. Orphan run keys (those with no matching run)
        accumulate as the table grows, so they all share one range.
        """
        df, key = self.table(lookup.table), lookup.key
        requested_ids_df = self._run(lookup.wanted, batch).toDF(key)
        min_id, max_id = requested_ids_df.agg(F.min(key), F.max(key)).first()
        if min_id is None:
            return df.filter("false")
        in_range_df = df.filter(F.col(key).between(min_id, max_id))
        matched_df = skew_join(
            in_range_df, requested_ids_df.distinct(), key, "left_semi"
        )

        run_col = F.col("run_key")
        run_keys = [
            row.run_key
            for row in self.table("commission_runs").select(run_col).dropna().collect()
        ]
        bounds_df = matched_df.groupBy(
            run_col.isNull(), F.when(run_col.isin(run_keys), run_col)
        ).agg(F.min(run_col), F.max(run_col), F.min(key), F.max(key))
        range_predicates = [
            f"{_build_run_key_predicate(min_run, max_run, run_keys)} AND {key} BETWEEN {low} AND {high}"
            for *_, min_run, max_run, low, high in bounds_df.collect()
        ]
        return df.filter(" OR ".join(sorted(range_predicates)) or "false")


class DatabaseWarehouse:
    """Pushes each extract down to the database and reads the result over multiple connections."""

    def __init__(self, database: Database):
        self._database = database

    def extract(self, definition: Definition, batch: Batch) -> DataFrame:
        query = _substitute_runs(definition.query, _build_runs_subquery(batch))
        table_names = {
            name: self._database.table_name(name) for name in _parse_table_names(query)
        }
        return self._database.query(query.format(**table_names), definition.split_by)


def _build_run_key_predicate(
    min_key: int | None, max_key: int | None, known_keys: list[int]
) -> str:
    """Build a SQL predicate for one run key, or for a key range excluding ``known_keys``."""
    if min_key is None:
        return "run_key IS NULL"
    if min_key == max_key:
        return f"run_key = {min_key}"
    key_literals = ", ".join(map(str, known_keys))
    return (
        f"run_key BETWEEN {min_key} AND {max_key} AND run_key NOT IN ({key_literals})"
    )


def _build_runs_subquery(batch: Batch) -> str:
    return f"SELECT run_key FROM {{commission_runs}} WHERE {batch.run_condition}"


def _substitute_runs(query: str, runs_sql: str) -> str:
    """Substitute the selected runs and strip comment lines so the query works as a subquery."""
    return re.sub(r"(?m)^\s*--.*\n", "", query).replace(
        f"{{{SELECTED_RUNS}}}", runs_sql
    )


def _parse_key_joins(query: str) -> _KeyJoins | None:
    pattern = r"(?s)FROM \{(\w+)\} (\w+)\n-- begin joins by (.+?)\n(.+?)-- end joins\n"
    if not (match := re.search(pattern, query)):
        return None
    table, alias, keys, join_sql = match.groups()
    return _KeyJoins(table, alias, keys.split(", "), join_sql)


def _parse_table_names(query: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(query) if name}
