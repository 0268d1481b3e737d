"""Readers for the raw inputs of the data lake.

Raw files arrive as all-string columns. Landed tables are Parquet folders named
``<name>.parquet`` inside a source folder; the readers here also accept the
original CSV, JSON-lines and record-list forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Raw column names of each landed input, after the landing number.
REGISTRATION_COLUMNS = [
    "immatriculation", "marque", "nom", "puissance", "longueur",
    "nb_places", "nb_portes", "couleur", "occasion", "prix",
]
CLIENT_COLUMNS = [
    "age", "sexe", "taux", "situation_familiale", "nb_enfants_acharge", "deuxieme_voiture", "immatriculation",
]
PROSPECT_COLUMNS = ["age", "sexe", "taux", "situation_familiale", "nb_enfants_acharge", "deuxieme_voiture"]
CATALOG_COLUMNS = ["marque", "nom", "puissance", "longueur", "nb_places", "nb_portes", "couleur", "occasion", "prix"]
CO2_COLUMNS = ["c0", "marque_modele", "bonus_malus", "rejets_co2", "cout_energie"]
# Keys of one prospect record in the record list, in the order of the CSV columns.
PROSPECT_RECORD_KEYS = ["age", "sexe", "taux", "situationFamiliale", "nbEnfantsAcharge", "2eme voiture"]

RAW_TABLES = {
    "registration_file_rows": ["row_seq", *REGISTRATION_COLUMNS],
    "client_file_rows": ["row_seq", "source_file", *CLIENT_COLUMNS],
    "prospect_records": ["seq", "value"],
    "prospect_file_rows": ["row_seq", *PROSPECT_COLUMNS],
    "catalog_documents": ["doc_id", *CATALOG_COLUMNS],
    "co2_sheet_rows": ["row_seq", *CO2_COLUMNS],
    "change_messages": ["seq", "subject", "target_table", "table_pk", "body", "published_at"],
    "sync_messages": ["seq", "landing_file", "subject", "target_table", "table_pk", "body"],
}


def strings_schema(columns: list[str], seq: str | None = None) -> StructType:
    fields = [StructField(seq, LongType(), False)] if seq else []
    fields += [StructField(c, StringType(), True) for c in columns]
    return StructType(fields)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A landed raw table, projected to its known columns."""
    df = spark.read.parquet(table_path(source_dir, name))
    cols = RAW_TABLES.get(name)
    return df.select(*cols) if cols else df


def csv_scan(spark: SparkSession, path: str, columns: list[str], encoding: str = "UTF-8", delimiter: str = ",") -> DataFrame:
    """A CSV file with a header, every value a string, no type inference."""
    return (
        spark.read.schema(strings_schema(columns))
        .option("header", True)
        .option("encoding", encoding)
        .option("delimiter", delimiter)
        .csv(path)
    )


def document_scan(spark: SparkSession, path: str, columns: list[str], id_column: str = "_id") -> DataFrame:
    """A JSON-lines document collection; the store's own id is kept as ``doc_id``."""
    df = spark.read.schema(strings_schema([id_column, *columns])).json(path)
    return df.withColumnRenamed(id_column, "doc_id")


def record_list_scan(records: DataFrame, keys: list[str], seq: str = "seq", value: str = "value") -> DataFrame:
    """Decode an ordered list of JSON records into one string column per key.

    Non-string JSON values keep their JSON text; missing keys and JSON nulls are NULL.
    """
    schema = strings_schema(keys)
    return records.select(F.col(seq), F.from_json(F.col(value), schema).alias("r")).select(seq, "r.*")


def paged_json_scan(spark: SparkSession, paths: list[str], element_schema: StructType) -> DataFrame:
    """Concatenate pages of ``{"result": [...]}`` documents into rows."""
    page = StructType([StructField("result", ArrayType(element_schema))])
    return spark.read.schema(page).json(paths).select(F.inline("result"))
