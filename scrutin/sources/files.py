"""File formats the source offices and analysts use: CSV variants, GeoJSON, annotated tables.

Every reader takes a declared schema or reads text and casts explicitly, so codes with
leading zeros stay text and nothing is inferred. Readers return DataFrames that Spark
splits by file and block; writers write one part per partition.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrutin.functions.codes import to_number, zero_pad

NA_TOKENS = ("NA", "na", "")


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """A ``sep``-separated UTF-8 file with a header, read under ``schema`` (quoted fields kept)."""
    return (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("encoding", "UTF-8").schema(schema).csv(path))


def scan_text_csv(spark: SparkSession, path: str, columns, sep: str = ";") -> DataFrame:
    """The listed columns read as text (the safe way to read codes and locale numbers)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return scan_csv(spark, path, schema, sep)


def locale_number(c, na_tokens=NA_TOKENS) -> Column:
    """A number written with a decimal comma; the listed tokens are missing."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(~t.isin(*na_tokens), to_number(F.translate(t, ",", ".")))


def scan_locale_csv(spark: SparkSession, path: str, text_columns, number_columns, sep: str = ";",
                    na_tokens=NA_TOKENS) -> DataFrame:
    """Text columns as text, number columns parsed from decimal-comma text (NA, na, empty missing)."""
    df = scan_text_csv(spark, path, [*text_columns, *number_columns], sep)
    return df.select(*text_columns, *[locale_number(c, na_tokens).alias(c) for c in number_columns])


def scan_tolerant_csv(spark: SparkSession, path: str, columns, sep: str = ";") -> DataFrame:
    """Rows with more fields than the header are dropped; short rows are padded with nulls.

    A spare trailing column catches surplus fields: a long row fills it and is removed,
    while a short row leaves the missing columns null, as the source tools do.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "_spare"]])
    df = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
          .option("mode", "PERMISSIVE").schema(schema).csv(path))
    return df.where(F.col("_spare").isNull()).select(*columns)


def write_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write ``df`` to the new folder ``path`` as ``sep``-separated CSV with a header in each part."""
    df.write.option("header", True).option("sep", sep).option("escape", '"').csv(path)


def scan_boundaries_geojson(spark: SparkSession, path: str, code_property: str = "code") -> DataFrame:
    """One row per feature of GeoJSON FeatureCollection files, keyed by the padded commune code.

    Geometry is declared as a string, so it stays the feature's JSON text, unchanged.
    """
    schema = T.StructType([T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StringType()),
    ])))])
    fc = spark.read.option("multiLine", True).schema(schema).json(path)
    feats = fc.select(F.explode("features").alias("f"))
    return feats.select(zero_pad(F.col("f.properties").getItem(code_property), 5).alias("code_geo"),
                        F.col("f.properties").getItem("nom").alias("nom"), F.col("f.geometry").alias("geometry"))


# ---------------------------------------------------------------------------------------
# Role-annotated tables: a tab-separated file whose three header lines give the column
# names, their kinds (continuous or discrete) and roles (class for the target, meta for
# identifiers and labels, empty for features).
# ---------------------------------------------------------------------------------------

def assign_roles(df: DataFrame, target: str, features, metas) -> DataFrame:
    """Keep target, features and metas, each column carrying its kind and role as metadata."""
    out = []
    for c in [*features, target, *metas]:
        numeric = isinstance(df.schema[c].dataType, T.NumericType)
        kind = "continuous" if numeric else "discrete"
        role = "class" if c == target else "meta" if c in metas else ""
        out.append(F.col(c).alias(c, metadata={"kind": kind, "role": role}))
    return df.select(*out)


def _header_lines(df: DataFrame) -> list[str]:
    names = [f.name for f in df.schema.fields]
    kinds = [f.metadata.get("kind", "continuous" if isinstance(f.dataType, T.NumericType) else "discrete")
             for f in df.schema.fields]
    roles = [f.metadata.get("role", "") for f in df.schema.fields]
    return ["\t".join(names), "\t".join(kinds), "\t".join(roles)]


def _escaped(cell: Column) -> Column:
    """A cell without tabs and line breaks: they are written as \\t, \\n and \\r, a backslash as two."""
    for plain, written in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        cell = F.replace(cell, F.lit(plain), F.lit(written))
    return cell


def _restored(cell: Column) -> Column:
    """The cell that ``_escaped`` wrote; doubled backslashes are set aside while the others are read."""
    cell = F.replace(cell, F.lit("\\\\"), F.lit("\x00"))
    for written, plain in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r"), ("\\0", ""), ("\x00", "\\")):
        cell = F.replace(cell, F.lit(written), F.lit(plain))
    return cell


def write_annotated(df: DataFrame, path: str) -> None:
    """Write tab-separated parts, each opening with the three header lines.

    The header is built from the schema on the driver (bounded: one entry per column) and
    each partition writes it before its rows, so every part file reads on its own.
    """
    header = "\n".join(_header_lines(df))
    cells = [_escaped(F.coalesce(F.col(f.name).cast("string"), F.lit(""))) for f in df.schema.fields]
    line = F.concat_ws("\t", *cells)
    # a row that reads like a header line is marked, so that reading can tell them apart
    lines = df.select(F.when(line.isin(*header.split("\n")), F.concat(F.lit("\\0"), line)).otherwise(line).alias("value"))

    def with_header(batches):
        import pandas as pd

        yield pd.DataFrame({"value": [header]})
        yield from batches

    lines.mapInPandas(with_header, "value string").write.text(path)


def scan_annotated(spark: SparkSession, path: str) -> DataFrame:
    """Read an annotated table: names and kinds from the header, header lines skipped in every part."""
    text = spark.read.text(path)
    head = text.limit(3).collect()
    names, kinds, roles = (r["value"].split("\t") for r in head[:3])
    fields = F.split(F.col("value"), "\t")
    body = text.where(~F.col("value").isin(*[r["value"] for r in head[:3]]))
    cols = []
    for i, (n, k, role) in enumerate(zip(names, kinds, roles)):
        cell = F.nullif(_restored(fields.getItem(i)), F.lit(""))
        value = to_number(cell) if k == "continuous" else cell
        cols.append(value.alias(n, metadata={"kind": k, "role": role}))
    return body.select(*cols)


# ---------------------------------------------------------------------------------------
# Headers as the offices type them: accents, apostrophes, padding and quotes.
# ---------------------------------------------------------------------------------------

def conform_name(name: str) -> str:
    """A header without accents, outer spaces and quotes; an apostrophe becomes an underscore."""
    plain = unicodedata.normalize("NFD", name.strip().strip('"').strip())
    return "".join(c for c in plain if not unicodedata.combining(c)).replace("'", "_")


def conform_headers(df: DataFrame, renames: dict | None = None) -> DataFrame:
    """Rename every column to its conformed name, then apply ``renames`` (conformed name -> new)."""
    renames = renames or {}
    names = [renames.get(conform_name(c), conform_name(c)) for c in df.columns]
    return df.toDF(*names)


def project_existing(df: DataFrame, required, optional=(), prefix: str | None = None) -> DataFrame | None:
    """The required columns, the optional ones that exist, and those starting with ``prefix``.

    Returns None when a required column is missing, so the caller treats the source as absent.
    """
    if any(c not in df.columns for c in required):
        return None
    keep = [*required, *[c for c in optional if c in df.columns]]
    if prefix:
        keep += [c for c in df.columns if c.startswith(prefix) and c not in keep]
    return df.select(*keep)


def resolve_column(df: DataFrame, exact, contains: str | None = None) -> str | None:
    """The first exact alias present, else the first column whose name holds ``contains``."""
    for name in exact:
        if name in df.columns:
            return name
    if contains:
        for c in df.columns:
            if contains.lower() in c.lower():
                return c
    return None
