"""Reading the landing feed and the star from a folder of Parquet tables.

Every table is read with a declared schema, so a drifting file fails loudly
instead of changing types, and Catalyst can prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, NumericType, StructType

# Raw feed lines as received: every value is text except the file id and the
# line number inside that file.
FEED_SCHEMA = (
    "lote_id bigint, fila int, anio string, estado string, edad_madre string, "
    "grupo_edad string, is_adolescente string, escolaridad string, nivel_escolar string, "
    "estado_civil string, tipo_parto string, institucion string, lugar_parto string, "
    "total_nacimientos string"
)
FEED_TEXT_COLUMNS = [
    "anio", "estado", "edad_madre", "grupo_edad", "is_adolescente", "escolaridad",
    "nivel_escolar", "estado_civil", "tipo_parto", "institucion", "lugar_parto",
    "total_nacimientos",
]

BATCHES_SCHEMA = (
    "lote_id bigint, archivo string, recibido_en timestamp, anio_registro int, "
    "codificacion string, origen string"
)
STATE_CATALOG_SCHEMA = (
    "clave int, nombre string, abreviatura string, region string, zona string"
)

DIM_FECHA_SCHEMA = "fecha_key int, anio int, decada string, periodo string"
DIM_ESTADO_SCHEMA = (
    "estado_key int, clave_inegi int, nombre_estado string, abreviatura string, "
    "region string, zona string"
)
DIM_MADRE_SCHEMA = (
    "madre_key int, edad_madre int, grupo_edad string, is_adolescente boolean, "
    "escolaridad string, nivel_escolar int, estado_civil string"
)
DIM_TIPO_PARTO_SCHEMA = (
    "tipo_parto_key int, tipo_parto string, institucion string, lugar_parto string"
)
FACT_SCHEMA = (
    "nacimiento_id bigint, fecha_key int, estado_key int, madre_key int, "
    "tipo_parto_key int, total_nacimientos bigint"
)
ALLOC_WEIGHTS_SCHEMA = (
    "weight_id int, weight_set string, region string, segmento string, categoria string, "
    "posicion int, peso_base decimal(18,6), pendiente_anual decimal(18,6), piso decimal(18,6)"
)
ALLOC_TOTALS_SCHEMA = "total_id bigint, nombre_estado string, anio int, total bigint"

TABLE_SCHEMAS = {
    "birth_feed": FEED_SCHEMA,
    "birth_feed_revised": FEED_SCHEMA,
    "feed_batches": BATCHES_SCHEMA,
    "state_catalog": STATE_CATALOG_SCHEMA,
    "dim_fecha": DIM_FECHA_SCHEMA,
    "dim_estado": DIM_ESTADO_SCHEMA,
    "dim_madre": DIM_MADRE_SCHEMA,
    "dim_tipo_parto": DIM_TIPO_PARTO_SCHEMA,
    "fact_nacimientos": FACT_SCHEMA,
    "alloc_weights": ALLOC_WEIGHTS_SCHEMA,
    "alloc_totals": ALLOC_TOTALS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of a folder with its declared schema.

    A stored column may be narrower than declared (an int for a bigint, a double
    for a decimal) and is widened.  A missing column, or one of a type that doesn't
    fit, raises ``ValueError`` naming the table, the column and both types.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    stored = {f.name: f.dataType for f in df.schema}
    declared = StructType.fromDDL(schema)
    drifted = [
        f"{f.name} should be {f.dataType.simpleString()}, is {stored[f.name].simpleString() if f.name in stored else 'missing'}"
        for f in declared if f.name not in stored or not _widens(stored[f.name], f.dataType)
    ]
    if drifted:
        raise ValueError(f"{table_path(folder, name)} differs from its declared columns: {'; '.join(drifted)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared])


def _widens(stored: DataType, declared: DataType) -> bool:
    """Whether values of the stored type can be read as the declared one."""
    whole = ["tinyint", "smallint", "int", "bigint"]
    a, b = stored.simpleString(), declared.simpleString()
    if b.startswith("decimal"):
        return isinstance(stored, NumericType)
    if b == "timestamp":
        return a in ("timestamp", "timestamp_ntz")
    return a == b or (a in whole and b in whole and whole.index(a) < whole.index(b))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw landing feed, one row per received line, copies included."""
    return read_table(spark, folder, "birth_feed")


@dataclass(frozen=True)
class Star:
    """The loaded warehouse: four dimensions and the births fact."""

    fact: DataFrame
    dim_fecha: DataFrame
    dim_estado: DataFrame
    dim_madre: DataFrame
    dim_tipo_parto: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_nacimientos": self.fact,
            "dim_fecha": self.dim_fecha,
            "dim_estado": self.dim_estado,
            "dim_madre": self.dim_madre,
            "dim_tipo_parto": self.dim_tipo_parto,
        }


def read_star(spark: SparkSession, folder: str) -> Star:
    """The five warehouse tables stored in ``folder``."""
    return Star(
        fact=read_table(spark, folder, "fact_nacimientos"),
        dim_fecha=read_table(spark, folder, "dim_fecha"),
        dim_estado=read_table(spark, folder, "dim_estado"),
        dim_madre=read_table(spark, folder, "dim_madre"),
        dim_tipo_parto=read_table(spark, folder, "dim_tipo_parto"),
    )
