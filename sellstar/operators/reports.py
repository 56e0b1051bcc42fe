"""Quality, reconciliation and sales reports over the landed, clean and keyed tables.

Every report aggregates with partial (map-side) aggregation before its shuffle,
and joins small aggregated results rather than raw lines where it can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellstar.functions import ci, cut, is_valid_tax_id, stable_id
from sellstar.operators import cleanse
from sellstar.operators.dimensions import PRODUCT_ID_PREFIX
from sellstar.operators.facts import agg_repeated_lines, latest_order
from sellstar.operators.joins import broadcast_if_small, join_distributor
from sellstar.schemas import GOLD_COLUMNS
from sellstar.sources.tables import materialize

DECIMAL_SUM = "decimal(28,2)"


def _sum_qty(c: str = "qty") -> Column:
    return F.sum(c).cast(DECIMAL_SUM)


# -- landed and clean lines -------------------------------------------------


def silver_drop_report(raw: DataFrame, excluded: str = cleanse.DEFAULT_EXCLUDED_DISTRIBUTOR) -> DataFrame:
    """Landed lines per load date by what the silver filters do with them."""
    reason = cleanse.silver_drop_reason(raw, excluded)
    return raw.groupBy("load_ts", reason.alias("reason")).agg(F.count("*").alias("n_rows"))


def quarantine_unparsed_values(
    raw: DataFrame, excluded: str = cleanse.DEFAULT_EXCLUDED_DISTRIBUTOR
) -> DataFrame:
    """In-scope lines whose sales date or quantity did not parse, with the source text."""
    return unparsed_lines(cleanse.silver_with_unparsed(raw, excluded))


def unparsed_lines(silver: DataFrame) -> DataFrame:
    """The lines of ``silver_with_unparsed`` whose sales date or quantity did not parse, and which of the two."""
    bad_date = F.col("sales_date").isNull()
    bad_qty = F.col("qty").isNull()
    problem = (
        F.when(bad_date & bad_qty, F.lit("both"))
        .when(bad_date, F.lit("date"))
        .otherwise(F.lit("qty"))
    )
    return silver.where(bad_date | bad_qty).select(
        "file_name",
        "load_ts",
        "nf_number",
        "salesdate",
        "qty_text",
        problem.alias("problem"),
    )


def resent_files(raw: DataFrame) -> DataFrame:
    """Files landed under two or more load dates."""
    return (
        raw.groupBy("file_name")
        .agg(
            F.count_distinct("load_ts").alias("n_loads"),
            F.min("load_ts").alias("first_load"),
            F.max("load_ts").alias("last_load"),
            F.count("*").alias("n_rows"),
        )
        .where(F.col("n_loads") >= 2)
    )


def sales_date_lag(silver: DataFrame) -> DataFrame:
    """Silver lines per load date and whole weeks between sale and load."""
    days = F.datediff(F.to_date("load_ts"), F.col("sales_date"))
    lag = F.floor(days / F.lit(7)).cast("int")
    return silver.groupBy("load_ts", lag.alias("lag_weeks")).agg(F.count("*").alias("n_rows"))


def invalid_tax_id_report(silver: DataFrame) -> DataFrame:
    """Why each tax id of the clean lines is not a valid company number."""
    per_row = silver.select(
        F.explode(F.array_distinct(F.array("cnpj_revenda", "endcustomer_code"))).alias("cnpj")
    ).where(F.col("cnpj").isNotNull())
    counts = per_row.groupBy("cnpj").agg(F.count("*").alias("n_rows"))
    invalid = counts.where(~is_valid_tax_id("cnpj"))
    n = F.length("cnpj")
    reason = (
        F.when(F.col("cnpj") == F.lit(""), F.lit("empty"))
        .when(F.col("cnpj").rlike(r"^[0-9]{11}\z"), F.lit("person"))
        .when(n != F.lit(14), F.lit("length"))
        .otherwise(F.lit("check_digits"))
    )
    return invalid.select("cnpj", reason.alias("reason"), "n_rows")


def unknown_distributors(silver: DataFrame, dim_distributor: DataFrame) -> DataFrame:
    """Distributor names of the clean lines the distributor dimension cannot resolve."""
    per_name = silver.groupBy("distributor_name").agg(
        F.count("*").alias("n_rows"), _sum_qty().alias("qty")
    )
    resolved = join_distributor(per_name, dim_distributor)
    return resolved.where(F.col("distributor_id").isNull()).select(
        "distributor_name", "n_rows", "qty"
    )


def approx_distinct_resellers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct resellers per distributor."""
    return silver.groupBy("distributor_name").agg(
        F.approx_count_distinct("cnpj_revenda", rsd).cast("double").alias("n_resellers")
    )


def approx_qty_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per category class."""
    q = F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.where(F.col("qty").isNotNull())
        .groupBy(ci("type").alias("_k"))
        .agg(F.min("type").alias("type"), q.alias("_q"))
        .select(
            "type",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def top_skus(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent SKUs with their row counts.

    Counts come from a map-side-combined aggregation, so they are exact (the
    tightest error bound) and cost one small shuffle of (sku, partial count)
    pairs; the top ``k`` is then a partial top-k per partition.
    """
    counts = silver.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count("*").alias("n_rows")
    )
    return counts.orderBy(F.col("n_rows").desc(), F.col("sku").asc()).limit(k)


# -- keyed fact ---------------------------------------------------------------


def gold_unresolved_ids(gold: DataFrame) -> DataFrame:
    """Per load date, fact rows lacking each kind of dimension id."""
    named_customer = F.col("endcustomer_code").isNotNull() & (F.col("endcustomer_code") != "")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return gold.groupBy("load_ts").agg(
        F.count("*").alias("n_rows"),
        n(F.col("cnpj_id").isNull()).alias("no_reseller"),
        n(named_customer & F.col("endcustomer_cnpj_id").isNull()).alias("no_end_customer"),
        n(F.col("sku").isNotNull() & F.col("product_id").isNull()).alias("no_product"),
        n(F.col("distributor_id").isNull()).alias("no_distributor"),
    )


def sales_by_distributor_month(gold: DataFrame) -> DataFrame:
    month = F.date_format("sales_date", "yyyy-MM")
    return gold.groupBy("distributor_name", month.alias("month")).agg(
        F.count("*").alias("n_lines"), _sum_qty().alias("qty")
    )


def sales_by_reseller_group(
    gold: DataFrame, dim_company: DataFrame, dim_company_group: DataFrame
) -> DataFrame:
    """Sold quantity per reseller company group."""
    per_company = gold.groupBy("cnpj_id").agg(
        F.count("*").alias("_n"), _sum_qty().alias("_qty")
    )
    company_group = dim_company.groupBy("cnpj_id").agg(F.min("group_id").alias("group_id"))
    group_number = dim_company_group.select(
        "group_id", F.struct("group_id", "group_number").alias("_g")
    ).groupBy("group_id").agg(F.min("_g").alias("_g")).select(
        "group_id", F.col("_g.group_number").alias("group_number")
    )
    with_group = per_company.join(broadcast_if_small(company_group), "cnpj_id", "left").join(
        broadcast_if_small(group_number), "group_id", "left"
    )
    return with_group.groupBy("group_number").agg(
        F.sum("_n").alias("n_lines"),
        F.count_distinct("cnpj_id").alias("n_resellers"),
        F.sum("_qty").cast(DECIMAL_SUM).alias("qty"),
    )


def sales_by_product_model(gold: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sold quantity per product model."""
    per_product = gold.groupBy("product_id", "sku").agg(
        F.count("*").alias("_n"), _sum_qty().alias("_qty")
    )
    models = dim_product.groupBy("product_id").agg(F.min("model").alias("model"))
    joined = per_product.join(broadcast_if_small(models), "product_id", "left")
    return joined.groupBy("model").agg(
        F.sum("_n").alias("n_lines"),
        F.count_distinct("sku").alias("n_skus"),
        F.sum("_qty").cast(DECIMAL_SUM).alias("qty"),
    )


def top_resellers_per_distributor(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` resellers with the largest quantity per distributor, ties kept."""
    per_pair = (
        gold.where(F.col("cnpj_revenda").isNotNull())
        .groupBy("distributor_name", "cnpj_revenda")
        .agg(F.coalesce(_sum_qty(), F.lit(0).cast(DECIMAL_SUM)).alias("qty"))
    )
    w = Window.partitionBy("distributor_name").orderBy(F.col("qty").desc())
    ranked = per_pair.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "distributor_name", "cnpj_revenda", "qty", F.col("rank").cast("int").alias("rank")
    )


def end_customer_coverage(gold: DataFrame) -> DataFrame:
    named = F.col("endcustomer_code").isNotNull() & (F.col("endcustomer_code") != "")
    return gold.groupBy("distributor_name").agg(
        F.count("*").alias("n_lines"),
        F.count(F.when(named, 1)).alias("with_end_customer"),
        F.count(F.when(F.col("endcustomer_cnpj_id").isNotNull(), 1)).alias("resolved"),
    )


def raw_to_gold_reconciliation(raw: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per landed file and load: raw lines, silver lines and quantity, fact rows."""
    key_cols = ["file_name", "load_ts"]
    raw_counts = raw.groupBy(
        cut("file_name", cleanse.FILE_NAME_LEN).alias("file_name"),
        F.try_to_date(F.col("load_ts"), "yyyy-MM-dd").cast("timestamp_ntz").alias("load_ts"),
    ).agg(F.count("*").alias("raw_rows"))
    silver_counts = silver.groupBy(*key_cols).agg(
        F.count("*").alias("silver_rows"), _sum_qty().alias("silver_qty")
    )
    gold_counts = gold.groupBy(*key_cols).agg(F.count("*").alias("gold_rows"))
    joined = raw_counts.join(silver_counts, key_cols, "left").join(gold_counts, key_cols, "left")
    return joined.select(
        *key_cols,
        "raw_rows",
        F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
        "silver_qty",
        F.coalesce("gold_rows", F.lit(0)).cast("long").alias("gold_rows"),
    )


def fact_rebuild_diff(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Keys only stored, new keys, and keys whose values changed (NULL equals NULL)."""
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in GOLD_COLUMNS])
    r = rebuilt.select(*[F.col(c).alias(f"r_{c}") for c in GOLD_COLUMNS])
    j = s.join(r, s["s_business_key"] == r["r_business_key"], "full_outer")
    in_s = F.col("s_business_key").isNotNull()
    in_r = F.col("r_business_key").isNotNull()
    differs = [
        F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in GOLD_COLUMNS
    ]
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    change = (
        F.when(in_s & ~in_r, F.lit("only_stored"))
        .when(in_r & ~in_s, F.lit("new"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    out = j.select(
        F.coalesce("s_business_key", "r_business_key").alias("business_key"),
        change.alias("change"),
        F.when(in_s & in_r, changed)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )
    return out.where(F.col("change").isNotNull())


def quantity_corrections(gold: DataFrame) -> DataFrame:
    """Fact lines equal in date, invoice, distributor and SKU under several keys."""
    lines = gold.groupBy("sales_date", "nf_number", "distributor_name", "sku")
    quantities = [F.min("qty").alias("min_qty"), F.max("qty").alias("max_qty")]
    return lines.agg(F.count("*").alias("n_keys"), *quantities).where(F.col("n_keys") >= 2)


# -- dimensions and registry ------------------------------------------------------


def dimension_key_duplicates(
    dim_company: DataFrame, dim_product: DataFrame, dim_distributor: DataFrame
) -> DataFrame:
    """Natural keys held by two or more rows of a dimension, with the id joins use."""

    def dups(df: DataFrame, name: str, key: str, id_col: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(ci(key).alias("_k"))
            .agg(
                F.min(key).alias("key"),
                F.count("*").alias("n_rows"),
                F.min(id_col).cast("string").alias("kept_id"),
            )
            .where(F.col("n_rows") >= 2)
            .select(F.lit(name).alias("dimension"), "key", "n_rows", "kept_id")
        )

    return (
        dups(dim_company, "company", "cnpj", "cnpj_id")
        .unionByName(dups(dim_product, "product", "sku", "product_id"))
        .unionByName(dups(dim_distributor, "distributor", "name", "distributor_id"))
    )


def orphan_companies(dim_company: DataFrame, dim_company_group: DataFrame) -> DataFrame:
    groups = dim_company_group.select("group_id").distinct()
    unmatched = dim_company.join(groups, "group_id", "left_anti")
    return unmatched.select("cnpj_id", "group_id", "cnpj")


def company_group_sizes(dim_company_group: DataFrame, dim_company: DataFrame) -> DataFrame:
    sizes = dim_company.groupBy("group_id").agg(F.count("*").alias("_n"))
    return dim_company_group.join(sizes, "group_id", "left").select(
        "group_id", "group_number", F.coalesce("_n", F.lit(0)).cast("long").alias("n_companies")
    )


def product_id_conflicts(silver: DataFrame, dim_product: DataFrame) -> DataFrame:
    """SKU classes whose spellings hash to more than one stable product id."""
    spellings = (
        silver.select("sku")
        .unionByName(dim_product.select("sku"))
        .where(F.col("sku").isNotNull())
        .distinct()
    )
    ids = spellings.select(
        ci("sku").alias("_k"), "sku", stable_id("sku", PRODUCT_ID_PREFIX).alias("product_id")
    )
    pairs = ids.groupBy("_k", "product_id").agg(F.min("sku").alias("_sku"))
    per_class = pairs.groupBy("_k").agg(
        F.min("_sku").alias("sku"),
        F.count("*").alias("n_ids"),
        F.array_sort(F.collect_list("product_id")).alias("product_ids"),
    )
    return per_class.where(F.col("n_ids") >= 2).select("sku", "n_ids", "product_ids")


def registry_outcome_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("outcome").agg(F.count("*").alias("n"))


def activity_profile(companies: DataFrame) -> DataFrame:
    return companies.groupBy("code").agg(
        F.min("cnae").alias("text"), F.count_distinct("request_cnpj").alias("n_companies")
    ).select("code", "text", "n_companies")


def secondary_activity_counts(activities: DataFrame) -> DataFrame:
    return activities.groupBy("code_cnae_sec").agg(
        F.count("*").alias("n_rows"), F.count_distinct("request_cnpj").alias("n_companies")
    )


def late_line_share(silver: DataFrame, weeks: int = 8) -> DataFrame:
    """Per load date: clean lines, dated lines, lines sold more than ``weeks`` weeks
    before the load, and their share among dated lines (NULL when none is dated)."""
    days = F.datediff(F.to_date("load_ts"), F.col("sales_date"))
    late = F.floor(days / F.lit(7)) > F.lit(weeks)
    out = silver.groupBy("load_ts").agg(
        F.count("*").alias("n_lines"),
        F.count("sales_date").alias("n_dated"),
        F.count(F.when(late, 1)).alias("n_late"),
    )
    return out.withColumn(
        "late_share",
        F.when(F.col("n_dated") > 0, F.col("n_late") / F.col("n_dated")).cast("double"),
    )


def repeated_line_rate(raw: DataFrame) -> DataFrame:
    """Per landed file and load: lines, distinct lines and exact repeats inside it.

    Lines are told apart by their SHA-256 digest, a fraction of their size, so
    whole lines are not shuffled. Each value goes in with its length: values that
    run together otherwise, or are missing, give other digests.
    """
    values = [F.col(c).cast("string") for c in raw.columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    line = F.unhex(F.sha2(F.concat(*parts), 256)).alias("_line")
    per_line = raw.groupBy("file_name", "load_ts", line).agg(F.count("*").alias("_n"))
    return per_line.groupBy("file_name", "load_ts").agg(
        F.sum("_n").alias("n_rows"),
        F.count("*").alias("n_distinct"),
    ).withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))


def unusable_tax_ids(silver: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Invalid and rejected tax ids with the loads and the number of lines that name them in either role."""
    ids = silver.select("load_ts", F.explode(F.array_distinct(F.array("cnpj_revenda", "endcustomer_code"))).alias("cnpj"))
    seen = ids.where("cnpj IS NOT NULL").groupBy("cnpj").agg(
        F.min("load_ts").alias("first_load"), F.max("load_ts").alias("last_load"), F.count("*").alias("n_rows")
    )
    unusable = outcomes.where(F.col("outcome").isin("invalid", "rejected"))
    unusable = unusable.select(F.col("request_cnpj").alias("cnpj"), "outcome")
    return unusable.join(seen, "cnpj").select("cnpj", "outcome", "first_load", "last_load", "n_rows")


def monthly_sales_as_known(silver: DataFrame) -> DataFrame:
    """Lines and quantity per distributor and sales month as they were known after each load.

    Each delivery of a line counts from its own load until the next delivery of
    the same line. So every line is read once, however many loads there are: it
    adds to its group at one load and is taken off at the next, and running sums
    give the state after each load.
    """
    loads = silver.where("load_ts IS NOT NULL")
    by_load = Window.partitionBy("business_key", "load_ts").orderBy(*latest_order())
    versions = agg_repeated_lines(loads).withColumn("_rn", F.row_number().over(by_load)).where("_rn = 1")
    following = F.lead("load_ts").over(Window.partitionBy("business_key").orderBy("load_ts"))
    versions = versions.select(
        "load_ts", following.alias("_until"), "distributor_name", F.date_format("sales_date", "yyyy-MM").alias("month"), "qty"
    )
    steps = F.inline(F.array(
        F.struct(F.col("load_ts").alias("_at"), F.lit(1).alias("_sign")),
        F.struct(F.col("_until").alias("_at"), F.lit(-1).alias("_sign")),
    ))
    group = ["distributor_name", "month"]
    changes = versions.select(*group, "qty", steps).where("_at IS NOT NULL").groupBy(*group, "_at").agg(
        F.sum("_sign").alias("_lines"),
        F.sum(F.when(F.col("qty").isNotNull(), F.col("_sign"))).alias("_known"),
        F.sum(F.col("qty") * F.col("_sign")).cast("decimal(38,2)").alias("_qty"),
    )
    in_order = Window.partitionBy(*group).orderBy("_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.select(
        *group, "_at", F.lead("_at").over(in_order).alias("_next"),
        *[F.sum(c).over(so_far).alias(c) for c in ("_lines", "_known", "_qty")],
    ).where("_lines > 0")
    # One array of all load dates; a state holds for every load until the group's next change.
    dates = materialize(loads.select("load_ts").distinct()).agg(F.array_sort(F.collect_list("load_ts"))).scalar()
    states = states.withColumn("_dates", dates)
    holds = F.filter("_dates", lambda d: (d >= F.col("_at")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return states.withColumn("load_ts", F.explode(holds)).select(
        "load_ts", *group, F.col("_lines").alias("n_lines"),
        F.when(F.col("_known") > 0, F.col("_qty")).cast("decimal(28,2)").alias("qty"),
    )
