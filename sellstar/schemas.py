"""Schemas of the landed, clean and keyed tables and of the dimensions."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _strings(names: list[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# The twelve report columns of a delivered CSV file, in standard order.
REPORT_COLUMNS = [
    "tier2_partnercode",
    "endcustomer_code",
    "tier1_partnername",
    "distributor",
    "salestype",
    "salesdate",
    "invoice_number",
    "PN",
    "qty",
    "projeto",
    "type",
    "week",
]

# Lineage columns added at landing.
LINEAGE_COLUMNS = ["file_name", "load_ts"]

RAW = _strings(REPORT_COLUMNS + LINEAGE_COLUMNS)

STAGING_COLUMNS = [
    "tier2_partnercode",
    "endcustomer_code",
    "tier1_partnername",
    "distributor",
    "sales_type",
    "sales_date",
    "nf_number",
    "sku",
    "qty",
    "projeto",
    "type",
    "week",
    "file_name",
    "load_ts",
]
STAGING = _strings(STAGING_COLUMNS)

SILVER = StructType(
    [
        StructField("file_name", StringType()),
        StructField("load_ts", TimestampNTZType()),
        StructField("tier2_partnercode", StringType()),
        StructField("endcustomer_code", StringType()),
        StructField("distributor_name", StringType()),
        StructField("sales_type", StringType()),
        StructField("sales_date", DateType()),
        StructField("nf_number", StringType()),
        StructField("sku", StringType()),
        StructField("qty", DecimalType(18, 2)),
        StructField("cnpj_revenda", StringType()),
        StructField("projeto", StringType()),
        StructField("type", StringType()),
        StructField("week", StringType()),
        StructField("business_key", StringType()),
    ]
)

AGGREGATED_COLUMNS = [
    "business_key",
    "sales_type",
    "sales_date",
    "nf_number",
    "cnpj_revenda",
    "sku",
    "distributor_name",
    "endcustomer_code",
    "week",
    "type",
    "projeto",
    "load_ts",
    "qty",
    "file_name",
]

GOLD = StructType(
    [
        StructField("business_key", StringType()),
        StructField("cnpj_id", LongType()),
        StructField("cnpj_revenda", StringType()),
        StructField("endcustomer_cnpj_id", LongType()),
        StructField("endcustomer_code", StringType()),
        StructField("product_id", StringType()),
        StructField("sku", StringType()),
        StructField("distributor_name", StringType()),
        StructField("distributor_id", LongType()),
        StructField("sales_date", DateType()),
        StructField("qty", DecimalType(28, 2)),
        StructField("nf_number", StringType()),
        StructField("sales_type", StringType()),
        StructField("load_ts", TimestampNTZType()),
        StructField("file_name", StringType()),
        StructField("week", StringType()),
        StructField("projeto", StringType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD.fields]

DIM_COMPANY_GROUP = StructType(
    [
        StructField("group_id", LongType()),
        StructField("group_number", StringType()),
        StructField("legal_name", StringType()),
        StructField("brand_name", StringType()),
        StructField("creation_date", TimestampNTZType()),
        StructField("update_date", TimestampNTZType()),
    ]
)

DIM_COMPANY = StructType(
    [
        StructField("cnpj_id", LongType()),
        StructField("group_id", LongType()),
        StructField("cnpj", StringType()),
        StructField("legal_name", StringType()),
        StructField("brand_name", StringType()),
        StructField("uf", StringType()),
        StructField("sefaz_register_status", StringType()),
        StructField("creation_date", TimestampNTZType()),
        StructField("update_date", TimestampNTZType()),
    ]
)

DIM_PRODUCT = _strings(["product_id", "sku", "model"])

DIM_DISTRIBUTOR = StructType(
    [StructField("distributor_id", LongType()), StructField("name", StringType())]
)

RESPONSES = _strings(["request_cnpj", "body"])

# One item of a registry activity list.
ACTIVITY = StructType(
    [StructField("code", StringType()), StructField("text", StringType())]
)

# Registry fields that default to NULL when absent, then those that default to
# '' when absent, in the order the company table lists them.
REGISTRY_NULL_DEFAULT_FIELDS = [
    "cnpj",
    "tipo",
    "nome",
    "cep",
    "municipio",
    "porte",
    "abertura",
    "fantasia",
    "capital_social",
]
REGISTRY_EMPTY_DEFAULT_FIELDS = [
    "data_situacao",
    "complemento",
    "uf",
    "telefone",
    "email",
    "situacao",
    "bairro",
    "logradouro",
    "numero",
]

REGISTRY_DOCUMENT = StructType(
    [StructField("status", StringType())]
    + [
        StructField(n, StringType())
        for n in REGISTRY_NULL_DEFAULT_FIELDS + REGISTRY_EMPTY_DEFAULT_FIELDS
    ]
    + [
        StructField("atividade_principal", ArrayType(ACTIVITY)),
        StructField("atividades_secundarias", ArrayType(ACTIVITY)),
    ]
)

# Column order of the flattened company table.
COMPANY_COLUMNS = [
    "cnpj",
    "cnae",
    "code",
    "data_situacao",
    "complemento",
    "tipo",
    "nome",
    "uf",
    "telefone",
    "email",
    "situacao",
    "bairro",
    "logradouro",
    "numero",
    "cep",
    "municipio",
    "porte",
    "abertura",
    "fantasia",
    "capital_social",
]

ACTIVITY_COLUMNS = ["cnpj", "cnae_principal", "code_cnae_principal", "code_cnae_sec", "text"]
