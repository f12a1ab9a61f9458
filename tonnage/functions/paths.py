"""Column functions over '/'-separated node paths.

The root is '/'; a node at depth d is '/s1/.../sd'.  The ancestors of a path
are its prefixes ending at a segment boundary, down to the root.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT = "/"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def segments(path: Column | str) -> Column:
    """Array of the path's segments ('/' has none)."""
    p = _c(path)
    return F.when(p == ROOT, F.array().cast("array<string>")).otherwise(
        F.slice(F.split(p, "/"), 2, F.size(F.split(p, "/")) - 1)
    )


def depth(path: Column | str) -> Column:
    """Number of segments; the root has depth 0."""
    p = _c(path)
    return F.when(p == ROOT, F.lit(0)).otherwise(F.size(F.split(p, "/")) - 1).cast("int")


def ancestor_at(path: Column | str, level: Column) -> Column:
    """The ancestor-or-self of ``path`` at depth ``level`` (0 is the root)."""
    p = _c(path)
    return F.when(level == 0, F.lit(ROOT)).otherwise(
        F.array_join(F.slice(F.split(p, "/"), F.lit(1), level + 1), "/")
    )


def parent(path: Column | str) -> Column:
    """The path without its last segment; null for the root."""
    p = _c(path)
    d = depth(p)
    return F.when(d == 0, F.lit(None).cast("string")).otherwise(ancestor_at(p, d - 1))


def ancestors_or_self(path: Column | str) -> Column:
    """Array of structs (ancestor, depth) from the root down to the path itself."""
    p = _c(path)
    return F.transform(
        F.sequence(F.lit(0), depth(p)),
        lambda k: F.struct(ancestor_at(p, k).alias("ancestor"), k.cast("int").alias("depth")),
    )


def proper_ancestors(path: Column | str) -> Column:
    """Array of the strict ancestors of the path, root first ('/' has none)."""
    p = _c(path)
    return F.transform(
        F.filter(F.sequence(F.lit(0), depth(p)), lambda k: k < depth(p)),
        lambda k: ancestor_at(p, k),
    )


def build_path(*parts: Column | str) -> Column:
    """Join a location path and tail segments: '/a' + 'm' -> '/a/m', '/' + 'm' -> '/m'."""
    base = _c(parts[0])
    tail = [_c(x) for x in parts[1:]]
    joined = F.concat_ws("/", *tail)
    return F.when(base == ROOT, F.concat(F.lit("/"), joined)).otherwise(F.concat_ws("/", base, joined))


def tech_label(category: Column | str = "category", specific: Column | str = "specific") -> Column:
    """The label 'Category/Specific' used by reports."""
    return F.concat(_c(category), F.lit("/"), _c(specific))


TAIL_LABELS = ("model", "scenario", "parameter")


def split_labels(path: Column | str, n_tail: int = 3) -> dict[str, Column]:
    """Split a leaf path into its location and its last ``n_tail`` segments.

    Paths with no more than ``n_tail`` segments keep the whole path as the
    location and get null tail values.
    """
    p = _c(path)
    segs = segments(p)
    has_tail = F.size(segs) > n_tail
    location = F.when(
        has_tail,
        F.concat(F.lit("/"), F.array_join(F.slice(segs, F.lit(1), F.size(segs) - n_tail), "/")),
    ).otherwise(p)
    out = {"location": location}
    for i, name in enumerate(TAIL_LABELS[:n_tail] if n_tail == 3 else [f"label_{j}" for j in range(n_tail)]):
        out[name] = F.when(has_tail, F.element_at(segs, F.lit(-(n_tail - i)))).otherwise(F.lit(None).cast("string"))
    return out
