"""Purchases table maintenance: history import, compaction, reloads, merges, quarantine replay and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillbook import schema
from tillbook.functions.calendar import purchase_date
from tillbook.functions.checks import failed_checks, passes_checks
from tillbook.functions.money import amount_sum
from tillbook.ingest import records
from tillbook.operators.skew import Lookup, replicate_rows, shuffle_partitions
from tillbook.scratch import checkpoint, checkpoint_with_metrics, temporary_table
from tillbook.sources.filesystem import Folder
from tillbook.sources.purchase_store import PurchaseStore, checkpoint_with_month_filter
from tillbook.sources.store import get_folder_version

_REMOVED_DUPLICATES_SCHEMA = (
    StructType().add("removed_id", LongType()).add("kept_id", LongType())
)


def control_totals(purchases: DataFrame, *group_cols: Column) -> DataFrame:
    """Compute control totals per purchase date for reconciling two copies of a table."""
    return purchases.groupBy(*group_cols, purchase_date().alias("purchase_date")).agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("quantity").alias("quantity"),
        amount_sum("total_price").alias("revenue"),
        F.count_if(F.isnull("gender")).alias("null_genders"),
        F.count_if(F.isnull("discount_per_item")).alias("null_discounts"),
    )


def verify_totals(written_df: DataFrame, expected_totals: DataFrame) -> DataFrame:
    """Return the `control_totals` of `written_df`, or raise if they differ from `expected_totals`."""
    totals = checkpoint(control_totals(written_df))
    mismatch = (
        totals.union(expected_totals)
        .groupBy(*totals.columns)
        .count()
        .filter("count != 2")
        .first()
    )
    if mismatch:
        raise RuntimeError(
            f"the stored purchases of {mismatch.purchase_date} differ from the source"
        )
    return totals


def import_history(
    store: PurchaseStore, history: DataFrame, by_load: bool = False
) -> DataFrame:
    """Initialise the purchases table from `history`, preserving ids and nulls.

    Rows that fail validation are written to the `refused_rows` table instead. Returns the
    `control_totals` of the valid rows, computed from `history`. With `by_load`, rows keep the layout
    of their original loads, with one folder per load date.
    """
    is_valid = passes_checks(schema.ROW_CHECKS)
    with store.transaction():
        if store.has("purchases"):
            raise ValueError(f"the store at {store.root} has purchases already")
        totals, metrics = checkpoint_with_metrics(
            control_totals(history, is_valid.alias("sound")),
            last_id=F.max("max_id"),
            refused=~F.bool_and("sound"),
        )
        # Per-file overhead dominates when writing many small files, so prevent Spark from coalescing the write tasks.
        num_tasks = shuffle_partitions(history) if by_load else None
        store.add_purchases(
            history.filter(is_valid) if metrics["refused"] else history,
            tasks=num_tasks,
            by_load=by_load,
        )
        if metrics["refused"]:
            store.append(
                "refused_rows",
                history.filter(~is_valid).withColumn(
                    "reasons", failed_checks(schema.ROW_CHECKS)
                ),
            )
        store.last_id = metrics["last_id"] or 0
    return totals.filter("sound").drop("sound")


def import_and_verify(store: PurchaseStore, history: DataFrame) -> DataFrame:
    """Import `history` and commit only if the written files match the source's `control_totals`.

    The totals are saved to the `import_totals` table; reruns return them without importing again.
    """
    with store.transaction():
        if not store.has("import_totals"):
            expected_totals = import_history(store, history)
            store.append(
                "import_totals", verify_totals(store.purchases(), expected_totals)
            )
    return store.read("import_totals")


def compact(store: PurchaseStore, file_bytes: int = 128 << 20) -> None:
    """Compact small files into files of about `file_bytes`, and commit if the control totals match.

    Each load writes small files to every month with late-arriving rows, and reloads leave superseded
    rows that readers must filter out. Folders whose files average over half the target size are
    skipped, so the cost scales with new loads rather than table size. Without a new load this is a
    no-op. The `loaded_files` table, which every load reads, is also compacted.
    """
    if file_bytes < 1:
        raise ValueError("the size of a file must be positive")
    with store.transaction():
        sizes = {
            folder: Folder(store.spark, folder).size()
            for folder in store.folders("purchases")
        }
        to_compact = [
            folder
            for folder, size in sizes.items()
            if size.bytes * 2 <= size.files * file_bytes
        ]
        if all(
            get_folder_version(folder) == store.notes.get("compacted_in")
            for folder in to_compact
        ):
            return
        source_df = store.purchases(to_compact)
        store.retire("purchases", keep=list(sizes.keys() - to_compact))
        store.add_purchases(
            source_df,
            tasks=sum(sizes[folder].bytes for folder in to_compact) // file_bytes + 1,
        )
        verify_totals(
            store.purchases(store.folders("purchases")[-1:]), control_totals(source_df)
        )
        if store.has("loaded_files"):
            store.replace("loaded_files", store.loaded_files().hint("rebalance"))
        store.notes["compacted_in"] = store.version


def reload_days(store: PurchaseStore, raw_df: DataFrame) -> int:
    """Replace each day for which `raw_df` has a newer fetch than the store; return the number of days.

    The new fetch supersedes the day's purchases and quarantined records even if all its records fail
    validation. Other days are neither read nor rewritten, and an older or already loaded fetch is ignored.
    Imported and merged rows have no request date, so they are never superseded.
    """
    with store.transaction():
        stored_fetches = store.latest_fetches().withColumnRenamed(
            "fetched_at", "stored_fetch"
        )
        new_fetches = records.select_fetch_per_day(raw_df).join(
            stored_fetches, "request_date", "left"
        )
        new_fetches = new_fetches.filter(
            "stored_fetch IS NULL OR fetched_at > stored_fetch"
        ).drop("stored_fetch")
        new_fetches, metrics = checkpoint_with_metrics(new_fetches, days=F.count("*"))
        if metrics["days"]:
            store.supersede_days(new_fetches)
            with temporary_table(
                records.validate(records.filter_by_fetches(raw_df, new_fetches))
            ) as validated_df:
                store.add_new_purchases(records.accepted_records(validated_df))
                store.add_to_quarantine(records.rejected_records(validated_df))
    return metrics["days"]


def merge_purchases(store: PurchaseStore, batch_df: DataFrame) -> DataFrame:
    """Insert the purchases in the typed `batch_df` that are missing from the store, and return them.

    Duplicates follow multiset semantics: a purchase that appears three times in the batch and once in
    the store is inserted twice. Both sides share one aggregation, so duplicates are partially
    aggregated before the shuffle. Only the months present in the batch are read from the store.
    """
    value_cols = list(schema.PURCHASE_VALUE_COLUMNS)
    batch_df, month_filter = checkpoint_with_month_filter(batch_df.select(*value_cols))
    with store.transaction():
        last_id = store.last_id
        missing_df = _multiset_difference(
            batch_df, store.purchases().filter(month_filter), value_cols
        )
        store.add_new_purchases(
            replicate_rows(missing_df, "copies", "copy").select(*value_cols)
        )
    return store.purchases().filter(F.col("id") > last_id)


def quarantine_rejects(store: PurchaseStore, raw_df: DataFrame) -> None:
    """Quarantine the rejected records in `raw_df`, skipping those already quarantined or released by a replay.

    Duplicates follow multiset semantics, so the result doesn't depend on how `raw_df` grew between runs.
    """
    columns = [*schema.RAW_PURCHASES_SCHEMA.names, "reject_reasons"]
    with store.transaction():
        rejected_df = records.rejected_records(records.validate(raw_df))
        if not store.has("quarantine"):
            store.add_to_quarantine(rejected_df)
            return
        existing_df = store.quarantine().unionByName(
            store.read("released_records", schema.QUARANTINE_SCHEMA)
        )
        missing_df = _multiset_difference(
            rejected_df, existing_df.filter("file_id IS NULL"), columns
        )
        missing_df, metrics = checkpoint_with_metrics(missing_df, rows=F.count("*"))
        if metrics["rows"]:
            store.add_to_quarantine(replicate_rows(missing_df, "copies", "copy"))


def replay_quarantine(store: PurchaseStore) -> int:
    """Move quarantined records that are missing only gender or discount to the purchases table.

    The table is more permissive than the loader: a null gender stays null and a null discount becomes 0.
    Strings such as 'nan' aren't null and aren't repaired. The `repair` column indicates what was missing,
    and the original raw records move to `released_records`. Returns the number of recovered records.
    """
    repair_expr = """CASE WHEN gender IS NULL AND discount_per_item IS NULL THEN 'both'
                     WHEN gender IS NULL THEN 'gender'
                     WHEN discount_per_item IS NULL THEN 'discount' END"""
    with store.transaction():
        quarantined_df = store.quarantine().withColumn("repair", F.expr(repair_expr))
        checks = {**schema.REPLAY_CHECKS, "nothing_to_mend": "repair IS NULL"}
        validated_df = records.validate(
            quarantined_df, checks, defaults={"discount_per_item": "0"}
        )
        validated_df, metrics = checkpoint_with_metrics(
            validated_df, recovered=F.count_if("accepted")
        )
        if metrics["recovered"]:
            store.add_new_purchases(records.accepted_records(validated_df))
            store.append(
                "released_records",
                records.restore_raw_fields(validated_df.filter("accepted")).drop(
                    "repair"
                ),
            )
            store.replace_quarantine(
                records.restore_raw_fields(validated_df.filter("NOT accepted"))
            )
    return metrics["recovered"]


def deduplicate_purchases(
    store: PurchaseStore, purchases: DataFrame | None = None
) -> None:
    """Deduplicate purchases on the eight value columns, keeping the full row with the lowest id.

    Deduplicates the stored table, or replaces it with the deduplicated `purchases` if given. Each
    dropped id is appended to the `removed_copies` table along with the id that was kept.
    """
    with store.transaction():
        source_df = store.purchases() if purchases is None else purchases
        # Use a struct as the key so that comparisons are null-safe.
        candidates = _find_duplicate_candidates(
            source_df.select(
                F.struct(*schema.PURCHASE_VALUE_COLUMNS).alias("purchase"), "id"
            )
        )
        groups = candidates.groupBy("purchase").agg(
            F.min("id").alias("kept_id"), F.max("id").alias("last_id")
        )
        duplicates = Lookup(
            groups.filter("kept_id < last_id").drop("last_id"), ["purchase"]
        ).join(candidates)
        removed_ids = Lookup(
            duplicates.filter("id != kept_id").select("id", "kept_id"), ["id"]
        )
        if purchases is not None:
            store.last_id = max(
                store.last_id, purchases.agg(F.max("id")).first()[0] or 0
            )
        elif not removed_ids.row_count:
            return
        store.retire("purchases")
        store.add_purchases(removed_ids.join_sparse(source_df, "left_anti"))
        store.append(
            "removed_copies", removed_ids.frame.toDF(*_REMOVED_DUPLICATES_SCHEMA.names)
        )


def with_duplicate_counts(store: PurchaseStore) -> DataFrame:
    """Return the stored purchases with a `copies` column that counts each row plus its removed duplicates."""
    removed_counts = (
        store.read("removed_copies", _REMOVED_DUPLICATES_SCHEMA)
        .groupBy(F.col("kept_id").alias("id"))
        .count()
    )
    joined_df = Lookup(removed_counts, ["id"]).join_sparse(store.purchases(), "left")
    return joined_df.selectExpr(
        *schema.PURCHASES_SCHEMA.names, "coalesce(count, 0) + 1 AS copies"
    )


def _find_duplicate_candidates(keyed_df: DataFrame) -> DataFrame:
    """Return all rows with a duplicate `purchase`, plus a few false positives. Only hashes are shuffled."""
    hashed_df = keyed_df.withColumn("hash", F.xxhash64("purchase"))
    duplicate_hashes = Lookup(
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash"), ["hash"]
    )
    candidates, _ = duplicate_hashes.sift(hashed_df)
    return checkpoint(candidates.drop("hash"))


def _multiset_difference(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the values of `columns` more frequent in `left_df` than in `right_df`, with the excess as `copies`."""
    signed_df = left_df.select(*columns, F.lit(1).alias("sign")).union(
        right_df.select(*columns, F.lit(-1))
    )
    return (
        signed_df.groupBy(*columns)
        .agg(F.sum("sign").alias("copies"))
        .filter("copies > 0")
    )
