"""Reader of a tree of wide CSV files (one folder per node).

File names classify a file: ``intensities.csv`` and ``indicators.csv`` are
base files, ``intensities_2030.csv`` (or ``intensities2030.csv``) a yearly
file, ``targets.csv`` the node's targets.  Files are read whole by the task
that lists them (``binaryFile``) and unpivoted to canonical long cells with
pandas inside the task, because every file has its own header.
"""

from __future__ import annotations

import io
import re
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonnage.sources.tables import StoredTree

#: Targets have no yearly files: their columns are years.
FILE_PATTERN = re.compile(r"^(?:(intensities|indicators)_?(\d{4})?|(targets))\.csv$")

CELL_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("file_year", T.IntegerType()), T.StructField("category", T.StringType()),
    T.StructField("specific", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("material_unit", T.StringType()), T.StructField("production_unit", T.StringType()),
    T.StructField("column", T.StringType()), T.StructField("value", T.DoubleType()),
])


def _node_of(file_path: str, root: str) -> str:
    local = unquote(file_path)
    local = re.sub(r"^file:(//)?", "", local)
    root_local = re.sub(r"^file:(//)?", "", root).rstrip("/")
    rel = local[local.find(root_local) + len(root_local):] if root_local in local else local
    folder = rel.rsplit("/", 1)[0]
    return folder if folder else "/"


def _parse(root: str):
    def parse(batches):
        for pdf in batches:
            rows = []
            for file_path, content in zip(pdf["path"], pdf["content"]):
                name = unquote(file_path).rsplit("/", 1)[-1]
                m = FILE_PATTERN.match(name)
                if not m:
                    continue
                kind, year = m.group(1) or m.group(3), int(m.group(2) or 0)
                node = _node_of(file_path, root)
                table = pd.read_csv(io.BytesIO(bytes(content)), dtype=str, keep_default_na=False,
                                    skip_blank_lines=True)
                if kind == "intensities":
                    keys = ["Category", "Specific", "Description", "Material Unit", "Production Unit"]
                elif kind == "indicators":
                    keys = ["Resource"]
                else:
                    keys = ["Category", "Specific"]
                present = [k for k in keys if k in table.columns]
                long = table.melt(id_vars=present, var_name="column", value_name="text")
                long = long.replace({"": None})
                out = pd.DataFrame({
                    "kind": kind, "path": node, "file_year": year,
                    "category": long["Resource"] if kind == "indicators" else long.get("Category"),
                    "specific": None if kind == "indicators" else long.get("Specific"),
                    "description": long.get("Description"),
                    "material_unit": long.get("Material Unit"),
                    "production_unit": long.get("Production Unit"),
                    "column": long["column"],
                    "value": long["text"].astype(float),
                })
                rows.append(out)
            if rows:
                yield pd.concat(rows, ignore_index=True).reindex(columns=CELL_SCHEMA.fieldNames())
            else:
                yield pd.DataFrame(columns=CELL_SCHEMA.fieldNames())
    return parse


def read_tree_files(spark: SparkSession, root: str, kinds: tuple[str, ...] = ("intensities", "indicators", "targets")
                    ) -> StoredTree:
    """Read a folder tree of wide CSV files into canonical long cells.

    ``kinds`` limits the files that are listed and read, so one kind of
    table can be taken from an existing tree (the others come back empty).
    """
    glob = "*.csv" if len(kinds) == 3 else "{" + ",".join(f"{k}*.csv" for k in kinds) + "}"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root).select("path", "content"))
    cells = files.mapInPandas(_parse(root), CELL_SCHEMA)
    targets = cells.filter(F.col("kind") == "targets").select(
        "path", "category", "specific", F.col("column").cast("int").alias("year"), F.col("value").alias("target"))
    intensities = cells.filter(F.col("kind") == "intensities").select(
        "path", "file_year", "category", "specific", "description", "material_unit", "production_unit",
        F.col("column").alias("resource"), F.col("value").alias("intensity"))
    indicators = cells.filter(F.col("kind") == "indicators").select(
        "path", "file_year", F.col("category").alias("resource"), F.col("column").alias("indicator"),
        F.col("value").alias("factor"))
    return StoredTree(targets, intensities, indicators)


def read_datasets(spark: SparkSession, root: str) -> tuple[StoredTree, DataFrame]:
    """Read all datasets saved in folders of their own below ``root``.

    Returns their cells, with a first path segment that names the dataset's
    folder, and (folder, name, main_label, tail_labels) of each.
    """
    found = spark.read.schema("name string, main_label string, tail_labels array<string>").option("multiLine", True).json(
        f"{root.rstrip('/')}/*/metadata.json")
    return read_tree_files(spark, root), found.select(
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder"), "name", "main_label", "tail_labels")
