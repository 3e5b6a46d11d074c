"""Incremental sales ingestion. As in the batch pipeline, a key whose rows have differing values is a conflict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.literals import exprs
from shelfcast.operators import cleaning, folding, joins
from shelfcast.sources.batch_tables import BucketedTable, BucketSpec
from shelfcast.sources.specs import SALES
from shelfcast.sources.workspace import stage
from shelfcast.streaming.base import DEFAULT_SKU_BUCKETS, IncrementalJob

_VALUE_FIELDS = [field for field in SALES.fields if field.name not in SALES.key]
_LEDGER_SCHEMA = ", ".join(
    [
        *(f"{field.name} {field.kind.sql_type}" for field in SALES.fields),
        "in_conflict BOOLEAN, copies BIGINT, first_received_at TIMESTAMP_NTZ",
    ]
)

# Amounts are stored as decimal * (10^12)^scale, so that any finite double can be added and later retracted.
_AMOUNT_COLUMNS = {"units": "units_sold", "revenue": "revenue"}
_TOTALS_SCHEMA = """
    category STRING, sale_date DATE, units_scale INT, revenue_scale INT,
    skus BIGINT, units DECIMAL(38, 13), revenue DECIMAL(38, 13)"""


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by key and flag conflicts. The flag is permanent; unflagged keys have one set of values."""
    if folding.is_large(entries):
        value_cols = [field.name for field in _VALUE_FIELDS]
        spec = folding.DedupSpec(
            SALES.key,
            compared=value_cols,
            lowest=["first_received_at"],
            summed=["copies"],
        )
        return folding.deduplicate_rows(
            entries.select(
                *SALES.key, *value_cols, "in_conflict", *spec.summed, *spec.lowest
            ),
            spec,
        )
    return entries.groupBy("sale_date", "sku").agg(
        *exprs(
            *(f"min({field.name}) AS {field.name}" for field in _VALUE_FIELDS),
            f"bool_or(in_conflict) OR {cleaning.has_conflicting_values(_VALUE_FIELDS)} AS in_conflict",
            "sum(copies) AS copies",
            "min(first_received_at) AS first_received_at",
        )
    )


def _entries(valid_df: DataFrame) -> DataFrame:
    return _merge_entries(
        valid_df.selectExpr(
            "*",
            "false AS in_conflict",
            "1L AS copies",
            "received_at AS first_received_at",
        )
    )


def _compute_total_deltas(entries: DataFrame, sign: str) -> DataFrame:
    """Return each non-conflicting entry's contribution to the daily totals, negated if ``sign`` is ``-``."""
    scale_exprs = (
        f"int(log10(greatest({column}, 1)) / 12) AS {name}_scale"
        for name, column in _AMOUNT_COLUMNS.items()
    )
    amount_exprs = (
        f"{sign}CAST({column} / pow(1e12, {name}_scale) AS DECIMAL(28, 13)) AS {name}"
        for name, column in _AMOUNT_COLUMNS.items()
    )
    return entries.where("NOT in_conflict").selectExpr(
        *SALES.key, f"{sign}1L AS skus", *scale_exprs, *amount_exprs
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    by_scale = totals.groupBy(
        "category", "sale_date", *(f"{name}_scale" for name in _AMOUNT_COLUMNS)
    )
    return by_scale.agg(
        *exprs(*(f"sum({name}) AS {name}" for name in ("skus", *_AMOUNT_COLUMNS)))
    )


class SalesLedger(IncrementalJob):
    """Deduplicates sales to one row per SKU and day. A differing row flags a conflict, however late it arrives."""

    spec = SALES

    def __init__(
        self, spark: SparkSession, folder: str, sku_buckets: int = DEFAULT_SKU_BUCKETS
    ):
        super().__init__(spark, folder)
        self.ledger = BucketedTable(
            spark,
            f"{folder}/ledger",
            _LEDGER_SCHEMA,
            BucketSpec("sku", sku_buckets, "sale_date"),
        )

    def merge_valid(self, valid_df: DataFrame, batch_id: int | str) -> None:
        self.ledger.merge(batch_id, _entries(valid_df), _merge_entries)

    def result(self) -> DataFrame:
        return self.ledger.read().selectExpr(
            *SALES.key,
            "IF(in_conflict, 'conflict', 'clean') AS status",
            *(
                f"IF(in_conflict, NULL, {field.name}) AS {field.name}"
                for field in _VALUE_FIELDS
                if field.required
            ),
            "copies",
            "datediff(date(first_received_at), sale_date) AS arrival_lag_days",
        )


class CategoryDemand(SalesLedger):
    """Maintains daily units and revenue per category. ``master`` must be cleaned and not change for a given folder.

    Each batch looks up only its own keys in the ledger and adjusts the totals by the difference between their new and
    previous contributions. Totals are decimals, so a newly conflicting key is retracted without rounding error.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        master: DataFrame,
        sku_buckets: int = DEFAULT_SKU_BUCKETS,
    ):
        super().__init__(spark, folder, sku_buckets)
        self._categories = stage(master.select("sku", "category"), "categories")
        by_quarter = BucketSpec("category", 1, "sale_date", days=91)
        self.totals = BucketedTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, by_quarter
        )

    def merge_valid(self, valid_df: DataFrame, batch_id: int | str) -> None:
        """Update the totals, then the ledger. Order matters: the deltas are computed from the pre-batch ledger."""
        if self.ledger.has(batch_id):
            return
        incoming_df = stage(_entries(valid_df), "entries")
        join_keys = list(SALES.key)
        stored_df = self.ledger.read(near=incoming_df)
        matched_df = (
            stage(stored_df.join(incoming_df, join_keys, "left_semi"), "known")
            if stored_df.inputFiles()
            else stored_df
        )
        # Most keys in a batch are new, so only those already in the ledger need to be merged.
        updated_df = _merge_entries(
            matched_df.unionByName(incoming_df.join(matched_df, join_keys, "left_semi"))
        )
        upserts_df = updated_df.unionByName(
            incoming_df.join(matched_df, join_keys, "left_anti")
        )
        deltas_df = _compute_total_deltas(upserts_df, "+").union(
            _compute_total_deltas(matched_df, "-")
        )
        self.totals.merge(
            batch_id,
            _merge_totals(joins.with_category(deltas_df, self._categories)),
            _merge_totals,
        )
        self.ledger.replace(
            batch_id,
            stored_df.join(matched_df, join_keys, "left_anti").unionByName(upserts_df),
        )

    def result(self) -> DataFrame:
        amount_exprs = (
            f"sum(double({name}) * pow(1e12, {name}_scale)) AS {name}"
            for name in _AMOUNT_COLUMNS
        )
        by_day = self.totals.read().where("skus > 0").groupBy("category", "sale_date")
        return by_day.agg(*exprs("sum(skus) AS skus", *amount_exprs))
