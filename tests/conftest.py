import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tonnage.sources.tables import StoredTree


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tonnage-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tonnage-test-checkpoint-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sample table folders sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


TARGET_SCHEMA = "path string, category string, specific string, year int, target double"
INTENSITY_SCHEMA = ("path string, file_year int, category string, specific string, description string, "
                    "material_unit string, production_unit string, resource string, intensity double")
INDICATOR_SCHEMA = "path string, file_year int, resource string, indicator string, factor double"


def make_tree(spark, targets, intensities, indicators) -> StoredTree:
    """A stored tree from short rows.

    targets:     (path, category, specific, year, target)
    intensities: (path, file_year, category, specific, resource, intensity), metadata left blank
                 unless the row has the three extra fields
    indicators:  (path, file_year, resource, indicator, factor)
    """
    ints = []
    for r in intensities:
        if len(r) == 6:
            p, y, c, s, res, v = r
            ints.append((p, y, c, s, None, "kg", "MW", res, v))
        else:
            ints.append(r)
    return StoredTree(
        spark.createDataFrame([(p, c, s, y, None if t is None else float(t)) for p, c, s, y, t in targets], TARGET_SCHEMA),
        spark.createDataFrame([(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], None if r[8] is None else float(r[8]))
                               for r in ints], INTENSITY_SCHEMA),
        spark.createDataFrame([(p, y, res, ind, None if v is None else float(v)) for p, y, res, ind, v in indicators],
                              INDICATOR_SCHEMA),
    )


def rows(df, *cols):
    """Sorted tuples of the given columns, for comparisons."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))
