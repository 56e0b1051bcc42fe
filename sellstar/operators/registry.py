"""Company-registry responses: validation, classification and flattening.

Responses are landed as ``(request_cnpj, body)`` rows, the body being the JSON
text the registry returned (NULL for a failed fetch). Everything here is a
native JSON expression over that table; no document passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from sellstar.functions import is_valid_tax_id
from sellstar.schemas import (
    ACTIVITY,
    ACTIVITY_COLUMNS,
    COMPANY_COLUMNS,
    REGISTRY_EMPTY_DEFAULT_FIELDS,
    REGISTRY_NULL_DEFAULT_FIELDS,
)

OK_STATUS = "OK"
_CORRUPT = "_corrupt"

# Scalar fields are parsed as text: a JSON number keeps its JSON text. The
# corrupt-record column catches text that is not one whole JSON value.
_SCALARS = StructType(
    [StructField("status", StringType())]
    + [
        StructField(n, StringType())
        for n in REGISTRY_NULL_DEFAULT_FIELDS + REGISTRY_EMPTY_DEFAULT_FIELDS
    ]
    + [StructField(_CORRUPT, StringType())]
)
# Activity lists are parsed on their own, so a malformed list cannot hide the
# document's scalar fields.
_ACTIVITIES = StructType(
    [
        StructField("atividade_principal", ArrayType(ACTIVITY)),
        StructField("atividades_secundarias", ArrayType(ACTIVITY)),
    ]
)


def parse_documents(responses: DataFrame) -> DataFrame:
    """Add ``_keys``, ``_doc``, ``_acts`` and ``_is_object`` to response rows."""
    keys = F.json_object_keys("body")
    doc = F.from_json("body", _SCALARS, {"columnNameOfCorruptRecord": _CORRUPT})
    acts = F.from_json("body", _ACTIVITIES)
    out = responses.withColumns({"_keys": keys, "_doc": doc, "_acts": acts})
    # As the only element of a list, a body must be one whole JSON document.
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    is_object = F.col("_keys").isNotNull() & F.col(f"_doc.{_CORRUPT}").isNull() & (F.size(alone) == 1)
    return out.withColumn("_is_object", F.coalesce(is_object, F.lit(False)))


def response_status(parsed: DataFrame) -> Column:
    """``ok``, ``rejected`` or ``failed`` for a parsed response row."""
    return (
        F.when(~F.col("_is_object"), F.lit("failed"))
        .when(F.col("_doc.status") == F.lit(OK_STATUS), F.lit("ok"))
        .otherwise(F.lit("rejected"))
    )


def split_registry_status(responses: DataFrame) -> DataFrame:
    """Classify each response; ``doc_cnpj`` is the document's tax id when it parsed."""
    parsed = parse_documents(responses)
    return parsed.select(
        "request_cnpj",
        response_status(parsed).alias("status"),
        F.when(F.col("_is_object"), F.col("_doc.cnpj")).alias("doc_cnpj"),
    )


def _present(field: str) -> Column:
    return F.array_contains(F.col("_keys"), F.lit(field))


def _first_activity(field: str) -> Column:
    item = F.get(F.col("_acts.atividade_principal"), 0)
    return F.coalesce(item.getField(field), F.lit(""))


def company_fields(parsed: DataFrame) -> list[Column]:
    """The twenty company columns of a parsed document, in table order."""
    exprs = {}
    for f in REGISTRY_NULL_DEFAULT_FIELDS:
        exprs[f] = F.col(f"_doc.{f}")
    for f in REGISTRY_EMPTY_DEFAULT_FIELDS:
        exprs[f] = F.when(_present(f), F.col(f"_doc.{f}")).otherwise(F.lit(""))
    exprs["cnae"] = _first_activity("text")
    exprs["code"] = _first_activity("code")
    return [exprs[c].alias(c) for c in COMPANY_COLUMNS]


def flatten_company_json(responses: DataFrame) -> DataFrame:
    """One company row of twenty text fields per accepted response."""
    parsed = parse_documents(responses)
    ok = parsed.where(response_status(parsed) == F.lit("ok"))
    return ok.select(F.col("request_cnpj"), *company_fields(ok))


def primary_activity(responses: DataFrame) -> DataFrame:
    """Code and text of the first primary activity of each accepted response."""
    parsed = parse_documents(responses)
    ok = parsed.where(response_status(parsed) == F.lit("ok"))
    return ok.select(
        "request_cnpj",
        _first_activity("code").alias("code"),
        _first_activity("text").alias("text"),
    )


def explode_secondary_activities(responses: DataFrame) -> DataFrame:
    """One row per secondary activity of every document, whatever its status."""
    parsed = parse_documents(responses).where(F.col("_is_object"))
    cnpj = F.when(_present("cnpj"), F.col("_doc.cnpj")).otherwise(F.lit(""))
    items = parsed.select(
        "request_cnpj",
        cnpj.alias("cnpj"),
        _first_activity("text").alias("cnae_principal"),
        _first_activity("code").alias("code_cnae_principal"),
        F.explode(F.col("_acts.atividades_secundarias")).alias("_item"),
    )
    return items.select(
        "request_cnpj",
        "cnpj",
        "cnae_principal",
        "code_cnae_principal",
        F.coalesce(F.col("_item.code"), F.lit("")).alias("code_cnae_sec"),
        F.coalesce(F.col("_item.text"), F.lit("")).alias("text"),
    )


def split_valid_tax_ids(ids: DataFrame, column: str = "cnpj") -> DataFrame:
    """Mark each id valid (14 ASCII digits, correct check digits) or not."""
    return ids.select(F.col(column), is_valid_tax_id(column).alias("is_valid"))


def count_tax_id_validity(marked: DataFrame) -> DataFrame:
    return marked.groupBy("is_valid").agg(F.count("*").alias("n"))


def join_registry_responses(valid_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Every landed response of each valid id; an id without one gets a NULL body."""
    ids = valid_ids.select(F.col("cnpj").alias("request_cnpj"))
    return ids.join(responses.select("request_cnpj", "body"), "request_cnpj", "left")


def enrich_companies(marked_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """One outcome per missing id: ``invalid``, ``ok``, ``rejected`` or ``failed``.

    An accepted id uses its OK document with the greatest text; a rejected one
    reports the tax id of its greatest rejected document.
    """
    ids = marked_ids.select(F.col("cnpj").alias("request_cnpj"), "is_valid")
    parsed = parse_documents(
        responses.join(
            ids.where("is_valid").select("request_cnpj"), "request_cnpj", "left_semi"
        )
    )
    status = response_status(parsed)
    per_id = parsed.groupBy("request_cnpj").agg(
        F.max(F.when(status == F.lit("ok"), F.col("body"))).alias("_ok_body"),
        F.max(F.when(status == F.lit("rejected"), F.col("body"))).alias("_rej_body"),
    )
    joined = ids.join(per_id, "request_cnpj", "left")
    outcome = (
        F.when(~F.col("is_valid"), F.lit("invalid"))
        .when(F.col("_ok_body").isNotNull(), F.lit("ok"))
        .when(F.col("_rej_body").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("failed"))
    )
    chosen = joined.withColumn("outcome", outcome).withColumn(
        "body",
        F.when(F.col("outcome") == "ok", F.col("_ok_body")).when(
            F.col("outcome") == "rejected", F.col("_rej_body")
        ),
    )
    doc = parse_documents(chosen.select("request_cnpj", "outcome", "body"))
    is_ok = F.col("outcome") == F.lit("ok")
    return doc.select(
        "request_cnpj",
        "outcome",
        F.when(F.col("outcome").isin("ok", "rejected"), F.col("_doc.cnpj")).alias("cnpj"),
        F.when(is_ok, F.col("_doc.nome")).alias("nome"),
        F.when(is_ok, F.col("_doc.fantasia")).alias("fantasia"),
        F.when(is_ok, F.when(_present("uf"), F.col("_doc.uf")).otherwise(F.lit(""))).alias("uf"),
        F.when(
            is_ok, F.when(_present("situacao"), F.col("_doc.situacao")).otherwise(F.lit(""))
        ).alias("situacao"),
    )


__all__ = [
    "ACTIVITY_COLUMNS",
    "count_tax_id_validity",
    "enrich_companies",
    "explode_secondary_activities",
    "flatten_company_json",
    "join_registry_responses",
    "parse_documents",
    "primary_activity",
    "split_registry_status",
    "split_valid_tax_ids",
]


def enrichment_tables(marked_ids: DataFrame, responses: DataFrame) -> dict[str, DataFrame]:
    """The four results of an enrichment of missing ids.

    ``companies``: the flattened accepted documents of the valid ids;
    ``activities``: their secondary activities; ``rejected``: valid ids whose
    registry answer was a rejection; ``invalid``: ids that failed validation.
    """
    valid = marked_ids.where(F.col("is_valid")).select(F.col("cnpj").alias("request_cnpj"))
    answered = responses.join(valid, "request_cnpj", "left_semi")
    outcomes = enrich_companies(marked_ids, responses)
    return {
        "companies": flatten_company_json(answered),
        "activities": explode_secondary_activities(answered),
        "rejected": outcomes.where(F.col("outcome") == "rejected").select("request_cnpj", "cnpj"),
        "invalid": marked_ids.where(~F.col("is_valid")).select("cnpj"),
    }
