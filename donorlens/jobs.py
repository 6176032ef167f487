"""Runnable jobs: one function per report or pipeline step, taking
``(spark, base_dir)`` where ``base_dir`` holds the CRM tables as
``<name>.parquet``.  Jobs that must leave files behind (stored tables, CSV
exports, shards, quarantines) write them to a fresh run folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.columns import utc_micros_literal
from donorlens.operators import sampling, stats
from donorlens.operators.compare import compare_groups
from donorlens.operators.encode import dummy_name, one_hot, sorted_categories
from donorlens.operators.impute import impute_iterative
from donorlens.operators.ordering import split_first_rest
from donorlens.operators.profile import column_profile
from donorlens.operators.reshape import flatten_json, normalize_columns, report_schema
from donorlens.plans import (
    attrition,
    extract,
    flags,
    indicators,
    leak_free,
    mailing,
    model,
    modelling,
    mortality,
    prospects,
    receipts,
)
from donorlens.plans.modelling import NUMERIC_FEATURES
from donorlens.sources.csv_io import scan_csv, write_csv
from donorlens.sources.shards import complete_shards, write_missing_shards
from donorlens.sources.storage import VersionedTable, append_table, list_children, replace_table, run_folder, table_folder
from donorlens.sources.tables import CRM_TABLES, CrmTables


def _extract_inputs(t: CrmTables) -> dict[str, DataFrame]:
    return dict(
        profiles=t.profiles,
        addresses=t.postal_addresses,
        regions=t.region_lookup,
        summaries=t.gift_summaries,
        ratings=t.wealth_ratings,
        receipts=t.receipts,
        batches=t.receipt_batches,
        sources=t.campaign_sources,
        published=t.published_names,
    )


# ---------------------------------------------------------------- extract


def mailable_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Primary addresses that can be mailed (status MAILABLE, state in the region lookup), with their region."""
    t = CrmTables(spark, base)
    return extract.mailable_addresses(t.postal_addresses, t.region_lookup)


def household_giving(spark: SparkSession, base: str) -> DataFrame:
    """Household giving summaries of families whose head has a mailable address (repeated summaries stay)."""
    t = CrmTables(spark, base)
    return extract.household_giving(t.gift_summaries, extract.mailable_addresses(t.postal_addresses, t.region_lookup))


def wealth_rating_pivot(spark: SparkSession, base: str) -> DataFrame:
    """The seven screening ratings of each rated mailable (account, household), one column per rating type."""
    t = CrmTables(spark, base)
    return extract.wealth_rating_pivot(t.wealth_ratings, extract.mailable_addresses(t.postal_addresses, t.region_lookup))


def published_name_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Per household head: published salutations and address line, else the profile's own."""
    t = CrmTables(spark, base)
    return extract.published_name_fallback(t.profiles, t.published_names)


def account_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Mailable accounts of individual households with household names resolved."""
    t = CrmTables(spark, base)
    mailable = extract.mailable_addresses(t.postal_addresses, t.region_lookup)
    return extract.account_profiles(t.profiles, mailable, t.published_names)


def bequest_history(spark: SparkSession, base: str) -> DataFrame:
    """First and last bequest date, fiscal year and amount per (account, household)."""
    t = CrmTables(spark, base)
    return extract.bequest_history(t.receipts, t.receipt_batches, t.campaign_sources)


def donor_extract(spark: SparkSession, base: str, export_quartile: int = 1) -> DataFrame:
    """Replace the stored extract table, export one quartile as CSV, return the stored table."""
    t = CrmTables(spark, base)
    folder = table_folder(spark, base, "donor_extract")
    # Stored partitioned by quartile, so exporting one quartile reads only that partition.
    stored = replace_table(extract.donor_extract(**_extract_inputs(t)), f"{folder}/extract", partition_by=["quartile"])
    stored = stored.select(*extract.EXTRACT_COLUMNS)
    write_csv(stored.where(stored.quartile == export_quartile), f"{folder}/export_quartile_{export_quartile}")
    return stored


# ---------------------------------------------------------------- attrition


def deaths_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Deceased-flag rows (profile x flag of the same household) per year of death."""
    t = CrmTables(spark, base)
    return attrition.deaths_by_year(t.profiles, t.account_flags)


def annual_attrition(spark: SparkSession, base: str) -> DataFrame:
    """Yearly death rate of accounts by account-creation year."""
    t = CrmTables(spark, base)
    return attrition.annual_attrition(t.profiles, attrition.deaths_by_year(t.profiles, t.account_flags))


def household_death_marks(spark: SparkSession, base: str) -> DataFrame:
    """1 for each household head whose household carries a deceased flag, else 0."""
    t = CrmTables(spark, base)
    return attrition.household_death_marks(t.profiles, t.account_flags)


def mortality_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Yearly death rate of individual donors at each age."""
    t = CrmTables(spark, base)
    return mortality.mortality_by_age(t.profiles, t.account_flags)


def death_mark_audit(spark: SparkSession, base: str) -> DataFrame:
    """Households whose death mark in the modelling table conflicts with other records."""
    t = CrmTables(spark, base)
    return mortality.death_mark_audit(
        build_modelling_table(spark, base), t.profiles, t.account_flags, t.receipts, t.receipt_batches, t.campaign_sources
    )


# ---------------------------------------------------------------- modelling table and prospects


def _modelling_inputs(t: CrmTables) -> dict[str, DataFrame]:
    return dict(
        profiles=t.profiles,
        addresses=t.postal_addresses,
        regions=t.region_lookup,
        summaries=t.gift_summaries,
        receipts=t.receipts,
        batches=t.receipt_batches,
        sources=t.campaign_sources,
        flags=t.account_flags,
    )


def build_modelling_table(spark: SparkSession, base: str) -> DataFrame:
    """The modelling table as a lazy plan over the CRM tables."""
    return modelling.modelling_table(**_modelling_inputs(CrmTables(spark, base)))


def stored_modelling_table(spark: SparkSession, base: str, job: str = "modelling_table") -> DataFrame:
    """Write the modelling table to a run folder and return it read back.

    Downstream model jobs read the stored copy: it cuts the lineage of the
    extract joins and survives executor loss between model fits.
    """
    return replace_table(build_modelling_table(spark, base), f"{run_folder(spark, job)}/modelling_table")


def modelling_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the household modelling table and return it read back."""
    return stored_modelling_table(spark, base)


def _giving_days(spark: SparkSession, base: str) -> DataFrame:
    t = CrmTables(spark, base)
    return leak_free.giving_days(t.receipts, t.receipt_batches, t.campaign_sources)


def leak_free_modelling_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the modelling table with giving features from before each household's first bequest."""
    rows = leak_free.leak_free_table(build_modelling_table(spark, base), leak_free.usable_giving(_giving_days(spark, base)))
    return replace_table(rows, f"{run_folder(spark, 'leak_free_modelling_table')}/modelling_table")


def giving_rhythm(spark: SparkSession, base: str) -> DataFrame:
    """Time between gifts of each household of the leak-free modelling table."""
    return leak_free.giving_rhythm(build_modelling_table(spark, base), _giving_days(spark, base))


def cohort_shift(spark: SparkSession, base: str) -> DataFrame:
    """How far the living households that the model scores differ from the deceased ones it learns from."""
    table = build_modelling_table(spark, base).checkpoint()
    return compare_groups(
        table, list(NUMERIC_FEATURES), F.col("death_flag") == 1, F.col("death_flag") == 0, ("deceased", "living")
    )


def source_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing and distinct values of every column of the CRM tables and among predicted households."""
    t = CrmTables(spark, base)
    predicted = build_modelling_table(spark, base).join(_predicted(spark, base), "family_id", "left_semi")
    return column_profile({name: t.table(name) for name in CRM_TABLES} | {"predicted_households": predicted})


def cohort_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sizes of the deceased (training) and living (scoring) cohorts and their bequestors."""
    return modelling.cohort_counts(build_modelling_table(spark, base))


def household_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Members per household and whether the head's own profile exists."""
    return modelling.household_sizes(CrmTables(spark, base).profiles)


def _predicted(spark: SparkSession, base: str) -> DataFrame:
    accepted, _ = prospects.parse_prospect_upload(CrmTables(spark, base).prospect_uploads)
    return accepted


def parse_prospect_upload(spark: SparkSession, base: str) -> DataFrame:
    """Accepted ids, with rejected lines written to a quarantine table."""
    accepted, rejected = prospects.parse_prospect_upload(CrmTables(spark, base).prospect_uploads)
    replace_table(rejected, f"{run_folder(spark, 'parse_prospect_upload')}/quarantine")
    return accepted


def observed_recall(spark: SparkSession, base: str) -> DataFrame:
    """How many living households already known as bequestors the uploaded predictions found."""
    return prospects.observed_recall(build_modelling_table(spark, base), _predicted(spark, base))


def found_living_bequestors(spark: SparkSession, base: str) -> DataFrame:
    """The living known bequestors that the uploaded predictions found."""
    return prospects.found_living_bequestors(build_modelling_table(spark, base), _predicted(spark, base))


def mark_future_bequestors(spark: SparkSession, base: str) -> DataFrame:
    """Every modelling row with a 0/1 mark for membership in the uploaded predictions."""
    marked = prospects.mark_predicted(build_modelling_table(spark, base), _predicted(spark, base))
    return marked.select("family_id", "future_bequestor")


def prospect_list(spark: SparkSession, base: str) -> DataFrame:
    """The prospect list, exported as CSV with a header; returns the exported rows."""
    folder = run_folder(spark, "prospect_list")
    rows = replace_table(
        prospects.prospect_list(build_modelling_table(spark, base), _predicted(spark, base)), f"{folder}/prospects"
    )
    write_csv(rows, f"{folder}/export")
    return rows


def prospect_mailing_list(spark: SparkSession, base: str) -> DataFrame:
    """One addressed piece per prospect that may be mailed, exported as CSV; the others are stored with the reason."""
    t = CrmTables(spark, base)
    folder = run_folder(spark, "prospect_mailing_list")
    rows = mailing.addressed_prospects(
        _prospects(spark, base), t.profiles, t.postal_addresses, t.region_lookup, t.account_flags, t.published_names
    )
    stored = replace_table(rows, f"{folder}/prospects")
    replace_table(stored.where("reason is not null").select("family_id", "reason"), f"{folder}/left_out")
    listed = stored.where("reason is null").drop("reason")
    write_csv(listed, f"{folder}/export")
    return listed


def indicator_lift(spark: SparkSession, base: str) -> DataFrame:
    """Predicted against other living households on flags and wealth ratings that the model never saw."""
    return indicators.indicator_lift(
        build_modelling_table(spark, base), _predicted(spark, base), open_flag_rollup(spark, base), wealth_rating_pivot(spark, base)
    )


def _prospects(spark: SparkSession, base: str) -> DataFrame:
    return prospects.prospect_list(build_modelling_table(spark, base), _predicted(spark, base))


def prospect_summary_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, deviation, extremes and quartiles of nine prospect columns."""
    # Read twice (moments, then ranks): pin the prospects instead of re-running their plan.
    return prospects.prospect_summary_stats(_prospects(spark, base).checkpoint(eager=True))


def prospect_region_counts(spark: SparkSession, base: str) -> DataFrame:
    """Prospects per region."""
    return prospects.prospect_region_counts(_prospects(spark, base))


def null_rates(spark: SparkSession, base: str) -> DataFrame:
    """Missing fraction of every modelling column among predicted households, before any filter."""
    return prospects.predicted_null_rates(build_modelling_table(spark, base), _predicted(spark, base))


def _predicted_ages(spark: SparkSession, base: str) -> DataFrame:
    return prospects.predicted_ages(build_modelling_table(spark, base), _predicted(spark, base))


def age_audit(spark: SparkSession, base: str) -> DataFrame:
    """Predicted households, those with a known age, and those aged 85 or more."""
    return prospects.age_audit(_predicted_ages(spark, base))


def prospect_age_groups(spark: SparkSession, base: str) -> DataFrame:
    """Predicted households aged up to 85 and 85 or more, as shares of all predicted ones."""
    return prospects.age_groups(_predicted_ages(spark, base))


def prospect_distributions(spark: SparkSession, base: str) -> DataFrame:
    """Histogram and density of prospects' age and years since their first and latest gift."""
    return prospects.distributions(_prospects(spark, base).checkpoint())


def prospect_list_changes(spark: SparkSession, base: str) -> DataFrame:
    """What each uploaded prediction list added, dropped and kept against the one before."""
    return prospects.list_changes(CrmTables(spark, base).prospect_uploads)


def age_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Twenty equal-width bins of predicted households' ages."""
    # Read twice (bounds, then counts): pin the ages instead of re-running their plan.
    return stats.histogram(_predicted_ages(spark, base).checkpoint(eager=True), "age", bins=20)


def density_curve(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of predicted households' ages on the histogram's count scale."""
    # Read twice (moments, then terms): pin the ages instead of re-running their plan.
    return stats.density_curve(_predicted_ages(spark, base).checkpoint(eager=True), "age", points=200, bins=20)


# ---------------------------------------------------------------- flags


def open_flag_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Engagement and contact flag roll-up for every account in the flag universe."""
    return flags.open_flag_rollup(CrmTables(spark, base).account_flags)


def engagement_flags(spark: SparkSession, base: str) -> DataFrame:
    """Flag roll-up per address of each flagged account of a predicted household."""
    t = CrmTables(spark, base)
    return flags.engagement_flags(t.profiles, t.postal_addresses, t.account_flags, _predicted(spark, base))


def engagement_flags_keep_unflagged(spark: SparkSession, base: str) -> DataFrame:
    """Flag roll-up per address of every account of a predicted household, flagged or not."""
    t = CrmTables(spark, base)
    return flags.engagement_flags(
        t.profiles, t.postal_addresses, t.account_flags, _predicted(spark, base), keep_unflagged=True
    )


def flag_concurrence(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each value of eleven flag columns among predicted accounts."""
    return flags.flag_concurrence(engagement_flags(spark, base))


def clean_flag_labels(spark: SparkSession, base: str) -> DataFrame:
    """Superfund labels of predicted accounts shortened to their tier text."""
    return flags.clean_flag_labels(engagement_flags(spark, base))


def flag_concurrence_all_predicted(spark: SparkSession, base: str) -> DataFrame:
    """``flag_concurrence`` with shares of all predicted accounts, flagged or not."""
    return flags.flag_concurrence(engagement_flags_keep_unflagged(spark, base))


# ---------------------------------------------------------------- receipts

# Receipts loaded before this moment form the stored table of the incremental jobs.
INCREMENT_CUTOFF_UTC = "2020-01-01T00:00:00"


def receipt_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Write the deduplicated receipts and return them read back."""
    rows = receipts.dedup_receipts(CrmTables(spark, base).receipts)
    return replace_table(rows, f"{run_folder(spark, 'receipt_dedup')}/receipts")


def receipt_validation(spark: SparkSession, base: str) -> DataFrame:
    """Validate receipts; write valid rows once each to a clean table and failures to a quarantine."""
    t = CrmTables(spark, base)
    folder = run_folder(spark, "receipt_validation")
    checked = replace_table(
        receipts.checked_receipts(t.receipts, t.profiles, t.receipt_batches, t.campaign_sources), f"{folder}/checked"
    )
    replace_table(checked.where("reason is null").drop("copies", "reason"), f"{folder}/clean")
    replace_table(checked.where("reason is not null").drop("copies"), f"{folder}/quarantine")
    return checked.select("txn_id", "copies", "reason")


def household_summary_from_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Each household's giving summary computed directly from receipts."""
    t = CrmTables(spark, base)
    return receipts.household_summary_from_receipts(t.receipts, t.receipt_batches)


def first_last_gift_per_account(spark: SparkSession, base: str) -> DataFrame:
    """Gift count, first and latest gift of every donor account."""
    t = CrmTables(spark, base)
    return receipts.first_last_gift_per_account(t.receipts, t.receipt_batches)


def _split_arrivals(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Receipts of the first load and those that arrived later."""
    later = F.col("posted_ts") >= F.timestamp_micros(F.lit(utc_micros_literal(INCREMENT_CUTOFF_UTC)))
    return rows.where(~later), rows.where(later)


def gift_summary_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Load receipts posted before the cutoff, merge the rest, merge them again (a no-op)."""
    t = CrmTables(spark, base)
    target = VersionedTable(spark, f"{run_folder(spark, 'gift_summary_upsert')}/household_summary")
    loaded, arrived = _split_arrivals(t.receipts)
    target.commit(receipts.household_summary_state(t.receipt_batches)(loaded))
    receipts.upsert_household_summary(target, arrived, t.receipts, t.receipt_batches)
    state = receipts.upsert_household_summary(target, arrived, t.receipts, t.receipt_batches)
    return receipts.finish_household_summary(state)


def bequest_history_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Load bequests posted before the cutoff, merge the rest, merge them again (a no-op)."""
    t = CrmTables(spark, base)
    target = VersionedTable(spark, f"{run_folder(spark, 'bequest_history_upsert')}/bequest_history")
    loaded, arrived = _split_arrivals(t.receipts)
    target.commit(receipts.bequest_history_state(t.receipt_batches, t.campaign_sources)(loaded))
    receipts.upsert_bequest_history(target, arrived, t.receipts, t.receipt_batches, t.campaign_sources)
    state = receipts.upsert_bequest_history(target, arrived, t.receipts, t.receipt_batches, t.campaign_sources)
    return receipts.finish_bequest(state)


def yearly_giving_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Gifts, donors and amount per fiscal year and region."""
    t = CrmTables(spark, base)
    return receipts.yearly_giving_by_region(t.receipts, t.receipt_batches, t.postal_addresses, t.region_lookup)


def approx_distinct_donors_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct donors per region (HyperLogLog)."""
    t = CrmTables(spark, base)
    return receipts.approx_distinct_donors_by_region(
        t.receipts, t.receipt_batches, t.postal_addresses, t.region_lookup
    )


def approx_gift_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact gift counts and approximate quartiles and 90th percentile per fiscal year."""
    t = CrmTables(spark, base)
    return receipts.approx_gift_quantiles(t.receipts, t.receipt_batches)


def bequest_totals_by_fiscal_year(spark: SparkSession, base: str) -> DataFrame:
    """Bequests, households and amount per fiscal year."""
    t = CrmTables(spark, base)
    return receipts.bequest_totals_by_fiscal_year(t.receipts, t.receipt_batches, t.campaign_sources)


def bequest_yield_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Households that each source first recruited, and the bequests they left later."""
    t = CrmTables(spark, base)
    return receipts.bequest_yield_by_source(t.receipts, t.receipt_batches, t.campaign_sources)


def ledger_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Receipt counts and totals per ledger account and transaction type."""
    t = CrmTables(spark, base)
    return receipts.ledger_rollup(t.receipts, t.campaign_sources)


def late_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Receipts loaded more than 30 days after their batch date."""
    t = CrmTables(spark, base)
    return receipts.late_receipts(t.receipts, t.receipt_batches)


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose ids point to no parent row, per reference."""
    t = CrmTables(spark, base)
    parts = [
        receipts.orphan_count(t.table(table), column, t.table(parent), parent_column, name)
        for name, table, column, parent, parent_column in receipts.ORPHAN_CHECKS
    ]
    return reduce(DataFrame.unionByName, parts)


def table_shapes(spark: SparkSession, base: str) -> DataFrame:
    """Row and column counts of every CRM table."""
    t = CrmTables(spark, base)
    return reduce(DataFrame.unionByName, [stats.table_shape(t.table(name), name) for name in CRM_TABLES])


# ---------------------------------------------------------------- exports and shards


def csv_export_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Export postal addresses as CSV with a header and read them back with the table's schema."""
    addresses = CrmTables(spark, base).postal_addresses
    path = write_csv(addresses, f"{run_folder(spark, 'csv_export_roundtrip')}/postal_addresses")
    return scan_csv(spark, path, schema=addresses.schema)


def _open_shard_set(spark: SparkSession, root: str) -> str:
    """The shard set that a stopped run left unfinished, else a new one."""
    sets = sorted(int(name[4:]) for name in list_children(spark, root) if name.startswith("set-"))
    if sets and len(complete_shards(spark, f"{root}/set-{sets[-1]}", "quartile", range(1, 5))) < 4:
        return f"{root}/set-{sets[-1]}"
    return f"{root}/set-{sets[-1] + 1 if sets else 1}"


def extract_quartile_shards(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the extract once, partitioned by quartile, and report each shard read back.

    Shards already complete in ``folder`` are kept; only missing ones are
    written, so a rerun after a stop completes the set without duplicates.
    """
    t = CrmTables(spark, base)
    folder = folder or _open_shard_set(spark, table_folder(spark, base, "extract_quartile_shards"))
    write_missing_shards(extract.donor_extract(**_extract_inputs(t)), folder, "quartile", range(1, 5))
    shards = spark.read.parquet(folder)
    return shards.groupBy("quartile").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("family_id").alias("min_family_id"),
        F.max("family_id").alias("max_family_id"),
    ).select(F.col("quartile").cast("int"), "row_count", "min_family_id", "max_family_id")


def split_export_halves(spark: SparkSession, base: str) -> DataFrame:
    """Split the modelling table, ordered by family, into two halves written as CSV with headers."""
    table = build_modelling_table(spark, base)
    folder = run_folder(spark, "split_export_halves")
    halves = replace_table(split_first_rest(table, [F.col("family_id")], "half"), f"{folder}/halves")
    write_csv(halves, f"{folder}/export", partition_by=["half"])
    return halves.select("family_id", "half")


# ---------------------------------------------------------------- bequest model


def _region_categories(spark: SparkSession, base: str) -> list[str]:
    return sorted_categories(CrmTables(spark, base).region_lookup, "region_code")


def impute_birth_year_mean(spark: SparkSession, base: str) -> DataFrame:
    """Birth years with missing values filled by the mean over the modelling table."""
    filled = model.impute_birth_year(build_modelling_table(spark, base), "mean")
    return filled.select("family_id", "birth_year")


def impute_birth_year_median(spark: SparkSession, base: str) -> DataFrame:
    """Birth years with missing values filled by the exact median over the modelling table."""
    filled = model.impute_birth_year(build_modelling_table(spark, base), "median")
    return filled.select("family_id", "birth_year")


def impute_birth_year_iterative(spark: SparkSession, base: str) -> DataFrame:
    """Chained-equation imputation of the birth year alone (equal to the mean fill)."""
    filled = model.impute_birth_year(stored_modelling_table(spark, base), "mice")
    return filled.select("family_id", "birth_year")


def impute_features_iterative(spark: SparkSession, base: str) -> DataFrame:
    """Chained equations over the nine numeric modelling columns at once."""
    table = stored_modelling_table(spark, base, "impute_features_iterative")
    filled = impute_iterative(table, list(NUMERIC_FEATURES))
    return filled.select("family_id", *NUMERIC_FEATURES)


def one_hot_regions(spark: SparkSession, base: str) -> DataFrame:
    """Region dummy columns of the modelling table, the first lookup region dropped."""
    categories = _region_categories(spark, base)
    encoded = one_hot(build_modelling_table(spark, base), "region_code", categories)
    return encoded.select("family_id", *[dummy_name("region_code", c) for c in categories[1:]])


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each household's 19 model features as one array, birth year mean-filled."""
    table = build_modelling_table(spark, base)
    return model.feature_vectors(model.impute_birth_year(table, "mean"), _region_categories(spark, base))


def _deceased_vectors(spark: SparkSession, base: str, job: str) -> DataFrame:
    table = stored_modelling_table(spark, base, job)
    vectors = model.feature_vectors(model.impute_birth_year(table, "mean"), _region_categories(spark, base))
    return vectors.where(F.col("death_flag") == 1)


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """The deceased cohort dealt into three shuffled folds, stratified by bequest label."""
    dead = build_modelling_table(spark, base).where(F.col("death_flag") == 1)
    return sampling.stratified_folds(dead.select("family_id", "bequest_received"), "bequest_received", "family_id", 3, 42)


def smote_oversample(spark: SparkSession, base: str) -> DataFrame:
    """The deceased cohort's feature vectors oversampled with exact-neighbour SMOTE."""
    dead = _deceased_vectors(spark, base, "smote_oversample")
    return sampling.smote(dead, "features", "bequest_received", "family_id", 5, 42, method="exact").select(
        "family_id", "synthetic", "bequest_received", "features"
    )


def approx_smote_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """SMOTE oversampling with neighbours from approximate (random-projection) search."""
    dead = _deceased_vectors(spark, base, "approx_smote_neighbours")
    return sampling.smote(dead, "features", "bequest_received", "family_id", 5, 42, method="approximate").select(
        "family_id", "synthetic", "bequest_received", "features"
    )


def run_bequest_model(
    spark: SparkSession,
    base: str,
    cross_validation: bool = True,
    refit: bool = True,
    tables: str | None = None,
):
    """Run the model experiment end to end and append its outputs to the stored tables.

    Appends held-out predictions, scored living rows and one results row per
    imputer (results need both parts) to ``tables`` (by default a fixed
    folder for the database, so a rerun adds rows).  Returns this
    run's rows.
    """
    tables = tables or table_folder(spark, base, "bequest_model")
    table = stored_modelling_table(spark, base, "bequest_model")
    runs = model.run_bequest_model(
        table, _region_categories(spark, base), cross_validation=cross_validation, refit=refit
    )
    out = {}
    if cross_validation:
        out["held_out"] = model.union_all([r.held_out for r in runs.values()])
        append_table(out["held_out"], f"{tables}/held_out")
    if refit:
        out["living"] = model.union_all([r.living for r in runs.values()])
        append_table(out["living"], f"{tables}/scored_living")
        out["importances"] = model.union_all([r.importances for r in runs.values()])
    if cross_validation and refit:
        out["results"] = model.results_rows(out["held_out"], out["importances"]).checkpoint(eager=True)
        append_table(out["results"], f"{tables}/results")
    return out


def train_and_score(spark: SparkSession, base: str) -> DataFrame:
    """Held-out predictions of the cross-validated bequest model, per imputer."""
    return run_bequest_model(spark, base)["held_out"]


def score_living_donors(spark: SparkSession, base: str) -> DataFrame:
    """Living households scored by the forest refitted on all deceased households, per imputer."""
    return run_bequest_model(spark, base, cross_validation=False)["living"]


#: The date as of which the model is replayed.
BACKTEST_CUTOFF = dt.date(2019, 7, 1)


def bequest_backtest(spark: SparkSession, base: str, cutoff: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    """Score the households living at ``cutoff`` by a model of that day; mark those that left a bequest since."""
    t = CrmTables(spark, base)
    households = leak_free.backtest_cohorts(
        build_modelling_table(spark, base), _giving_days(spark, base), leak_free.death_dates(t.profiles, t.account_flags), cutoff
    )
    stored = replace_table(households, f"{run_folder(spark, 'bequest_backtest')}/households")
    runs = model.run_bequest_model(
        stored.drop("later_bequest"), _region_categories(spark, base), strategies=("mean",), cross_validation=False
    )
    later = stored.select("family_id", "later_bequest").hint("merge")
    return runs["mean"].living.select("family_id", "probability").join(later, "family_id")


def label_leak_check(spark: SparkSession, base: str) -> DataFrame:
    """How much of the model's quality comes from bequests booked into its giving features.

    Cross-validates twice on the same households and folds: with giving
    features from all gifts, then from those before the first bequest.
    """
    everything = stored_modelling_table(spark, base, "label_leak_check")
    clean = leak_free.leak_free_table(everything, leak_free.usable_giving(_giving_days(spark, base)))
    clean = replace_table(clean, f"{run_folder(spark, 'label_leak_check')}/leak_free")
    same = everything.join(clean.select("family_id").hint("merge"), "family_id", "left_semi")
    held_out = [
        model.union_all([r.held_out for r in model.run_bequest_model(table, _region_categories(spark, base), refit=False).values()])
        for table in (same, clean)
    ]
    areas = model.compare_precision(*held_out, ("auc_pr_all_gifts", "auc_pr_leak_free"))
    return areas.withColumn("leak", F.col("auc_pr_all_gifts") - F.col("auc_pr_leak_free"))


def fit_forest_importances(spark: SparkSession, base: str) -> DataFrame:
    """Impurity importances of the refitted forest, ranked per imputer."""
    return run_bequest_model(spark, base, cross_validation=False)["importances"]


def model_results(spark: SparkSession, base: str) -> DataFrame:
    """One results row per imputer: accuracy, PR area, classification report and importances."""
    return run_bequest_model(spark, base)["results"]


def flatten_feature_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Each results row's importance list as ranked feature and score columns."""
    return model.flatten_feature_ranking(model_results(spark, base))


def predicted_id_export(spark: SparkSession, base: str) -> DataFrame:
    """Distinct living households predicted positive by any imputer, exported as CSV."""
    living = score_living_donors(spark, base)
    ids = living.where(F.col("y_pred") == 1).select("family_id").distinct()
    folder = run_folder(spark, "predicted_id_export")
    stored = replace_table(ids, f"{folder}/predicted_ids")
    write_csv(stored, f"{folder}/export")
    return stored


def flatten_model_report(spark: SparkSession, base: str) -> DataFrame:
    """The model results with the classification report spread into one column per metric.

    Column names join the report's keys with dots and then have spaces
    replaced by underscores (``macro_avg.recall``).
    """
    # The report carries the same pooled accuracy as the results row.
    results = model_results(spark, base).drop("feature_importance", "accuracy")
    return normalize_columns(flatten_json(results, "classification_report", report_schema(["0", "1"])))


def imputer_metric_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Five quality metrics of each imputer's model, one per row."""
    return model.compare_metrics(model_results(spark, base))


def mailing_gain(spark: SparkSession, base: str) -> DataFrame:
    """Bequestors reached when only the best-scored tenths of households are mailed."""
    return model.mailing_gain(train_and_score(spark, base))


def all_prospect_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every household put forward by an uploaded list or by the present model, once each."""
    uploaded = _predicted(spark, base).select("family_id", F.lit(True).alias("uploaded"), F.lit(False).alias("modelled"))
    modelled = predicted_id_export(spark, base).select("family_id", F.lit(False).alias("uploaded"), F.lit(True).alias("modelled"))
    return uploaded.unionByName(modelled).groupBy("family_id").agg(
        F.bool_or("uploaded").alias("uploaded"), F.bool_or("modelled").alias("modelled")
    )
