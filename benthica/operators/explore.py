"""Filtering, searching, ordering and paging of survey rows.

A filter spec compiles to one boolean ``Column``: the filters become a single
``Filter`` node that Catalyst pushes into the Parquet scan where it can
(ranges, equality, null tests), so unset or selective filters cost nothing.

Ordering uses a total order (the chosen key, then sample_id, then the other
columns) so that row numbers, pages and "first" rows do not depend on
partitioning. Numbering every row is a range-partitioned global sort with
per-partition offsets (``number_rows``), never a one-task window. A page, a
first row or the map's first 2,000 rows is a sorted limit: each task keeps
only its best ``offset + size`` rows before they are merged; pages far into the
table are found by row number.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benthica.operators.integration import ORDER_COLUMNS
from benthica.operators.ranking import number_rows

SORT_KEYS = ("sample_id", "species", "collection_date", "depth_m")
PAGE_SIZES = (25, 50, 100, 200)
DEFAULT_PAGE_SIZE = 50
MAP_POINT_LIMIT = 2000
# A page that starts beyond so many rows is found by row numbers instead of a sorted limit.
DEEP_ROWS = 100_000


@dataclass(frozen=True)
class FilterSpec:
    """The filters a user can set; None (or an empty list) leaves a filter unset."""
    species: tuple[str, ...] = field(default_factory=tuple)
    depth: tuple[float, float] | None = None
    date_range: tuple[dt.date, dt.date] | None = None
    latitude: tuple[float, float] | None = None
    longitude: tuple[float, float] | None = None
    search: str | None = None
    has_images: bool = False
    has_asv: bool = False
    has_coordinates: bool = False


def species_predicate(names) -> Column | None:
    names = list(names or ())
    return F.col("species").isin(names) if names else None


def depth_predicate(lo: float, hi: float) -> Column:
    return F.col("depth_m").between(float(lo), float(hi))


def _midnight(d) -> Column:
    """The start of a day given as a date, a datetime or ISO text, whatever the session's time zone."""
    return F.lit(str(d)[:10]).cast("timestamp_ntz")


def date_predicate(start, end) -> Column:
    return F.col("collection_date_parsed").between(_midnight(start), _midnight(end))


def bbox_predicate(lat, lon) -> Column | None:
    if lat is None or lon is None:
        return None
    return F.col("latitude").between(float(lat[0]), float(lat[1])) & \
        F.col("longitude").between(float(lon[0]), float(lon[1]))


def search_predicate(pattern: str) -> Column:
    """Case-insensitive, unanchored Java regular expression on id or species."""
    compiled = "(?iu)" + pattern
    return F.coalesce(F.col("sample_id").rlike(compiled), F.lit(False)) | \
        F.coalesce(F.col("species").rlike(compiled), F.lit(False))


def presence_predicate(images: bool = False, asv: bool = False, coordinates: bool = False) -> Column | None:
    parts = [F.col(c) for c, on in (("image_available", images), ("has_asv", asv),
                                    ("has_coordinates", coordinates)) if on]
    return _all(parts)


def _all(parts: list[Column | None]) -> Column | None:
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out & p
    return out


def spec_predicate(spec: FilterSpec) -> Column | None:
    """The conjunction of every set filter, or None when none is set."""
    return _all([
        species_predicate(spec.species),
        depth_predicate(*spec.depth) if spec.depth is not None else None,
        date_predicate(*spec.date_range) if spec.date_range is not None else None,
        bbox_predicate(spec.latitude, spec.longitude),
        search_predicate(spec.search) if spec.search else None,
        presence_predicate(spec.has_images, spec.has_asv, spec.has_coordinates),
    ])


def _keep(df: DataFrame, predicate: Column | None) -> DataFrame:
    # ``where`` already drops rows whose predicate is null; wrapping it in
    # coalesce(..., false) would hide the comparisons from Parquet pushdown.
    return df if predicate is None else df.where(predicate)


def _check_pattern(df: DataFrame, pattern: str) -> None:
    # An invalid pattern must fail the query, never return unfiltered rows:
    # evaluating it once on a literal surfaces the error before any job runs.
    df.sparkSession.range(1).select(F.lit("").rlike("(?iu)" + pattern)).collect()


def filter_species(df: DataFrame, names) -> DataFrame:
    return _keep(df, species_predicate(names))


def filter_depth(df: DataFrame, lo: float | None = None, hi: float | None = None) -> DataFrame:
    return df if lo is None or hi is None else _keep(df, depth_predicate(lo, hi))


def filter_dates(df: DataFrame, start=None, end=None) -> DataFrame:
    return df if start is None or end is None else _keep(df, date_predicate(start, end))


def filter_bbox(df: DataFrame, lat=None, lon=None) -> DataFrame:
    return _keep(df, bbox_predicate(lat, lon))


def search_samples(df: DataFrame, pattern: str) -> DataFrame:
    _check_pattern(df, pattern)
    return _keep(df, search_predicate(pattern))


def filter_presence(df: DataFrame, images: bool = False, asv: bool = False,
                    coordinates: bool = False) -> DataFrame:
    return _keep(df, presence_predicate(images, asv, coordinates))


def apply_filters(df: DataFrame, spec: FilterSpec) -> DataFrame:
    """Rows passing every set filter of ``spec``; an empty spec keeps all rows."""
    if spec.search:
        _check_pattern(df, spec.search)
    return _keep(df, spec_predicate(spec))


def geolocated(df: DataFrame) -> DataFrame:
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def select_columns(df: DataFrame, cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The chosen columns in the chosen order; an empty choice keeps all."""
    if not cols:
        return df
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown column: {unknown[0]}")
    return df.select(*cols)


def total_order(by: str, ascending: bool = True, columns: tuple[str, ...] = ORDER_COLUMNS) -> list[Column]:
    """The sort key (nulls last either way), then sample_id, then the other columns."""
    if by not in SORT_KEYS:
        raise ValueError(f"cannot sort by {by}; choose one of {', '.join(SORT_KEYS)}")
    key = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    rest = ["sample_id"] if by != "sample_id" else []
    rest += [c for c in columns if c not in (by, "sample_id")]
    return [key] + [F.col(c).asc_nulls_last() for c in rest]


def sort_samples(df: DataFrame, by: str = "sample_id", ascending: bool = True) -> DataFrame:
    """Every row once, numbered by ``position`` from 1 in the chosen total order."""
    order = total_order(by, ascending)
    return number_rows(df, order).select(*df.columns, "position")


def paginate(df: DataFrame, by: str = "sample_id", ascending: bool = True, page: int = 1,
             size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page (from 1) of the numbered rows; a page past the end is empty."""
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}")
    if page < 1:
        raise ValueError("pages are numbered from 1")
    order = total_order(by, ascending)
    first = (page - 1) * size
    if first >= DEEP_ROWS:
        place = F.col("position")
        return number_rows(df, order).where((place > first) & (place <= first + size)).select(*df.columns, "position")
    ranked = df.orderBy(*order).offset(first).limit(size)
    return ranked.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint") + first)


def explorer_page(df: DataFrame, spec: FilterSpec, by: str = "sample_id", ascending: bool = True,
                  page: int = 1, size: int = DEFAULT_PAGE_SIZE, cols=()) -> DataFrame:
    """Filter, sort, take one page and project, keeping the row positions."""
    rows = paginate(apply_filters(df, spec), by, ascending, page, size)
    chosen = list(cols) if cols else [c for c in df.columns]
    return select_columns(rows, chosen + ["position"])


def result_counts(df: DataFrame, spec: FilterSpec, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One row: matching rows, total rows and the number of pages they fill."""
    predicate = spec_predicate(spec)
    if spec.search:
        _check_pattern(df, spec.search)
    matching = F.count_if(F.coalesce(predicate, F.lit(False))) if predicate is not None else F.count(F.lit(1))
    agg = df.agg(matching.alias("matching"), F.count(F.lit(1)).alias("total"))
    pages = F.floor((F.col("matching") - 1) / page_size) + 1
    return agg.select("matching", "total", pages.cast("bigint").alias("pages"))


def lookup_sample(df: DataFrame, sample_id: str | None) -> DataFrame:
    """At most one row with that id: the smallest in the total order."""
    if sample_id is None:
        return df.where(F.lit(False))
    rows = df.where(F.col("sample_id") == sample_id)
    return rows.orderBy(*[F.col(c).asc_nulls_last() for c in ORDER_COLUMNS]).limit(1)


METADATA_FIELDS = ("sample_id", "collection_date", "latitude", "longitude", "depth_m", "species")


def _as_text(c: Column, dtype: str) -> Column:
    if dtype == "double":
        text = c.cast("string")
        plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
        text = F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
        return F.when(c.isNull(), None).when(text.rlike(r"[.eEIN]"), text).otherwise(F.concat(text, F.lit(".0")))
    return c.cast("string")


def sample_metadata(row: DataFrame) -> DataFrame:
    """One sample's six key fields as (position, property, value) rows."""
    types = dict(row.dtypes)
    entries = [F.struct(F.lit(i).alias("position"), F.lit(name).alias("property"),
                        _as_text(F.col(name), types[name]).alias("value"))
               for i, name in enumerate(METADATA_FIELDS, start=1)]
    return row.select(F.inline(F.array(*entries)))


def sample_overview(row: DataFrame) -> DataFrame:
    """One sample's overview: species, depth, flags, temperature, display image."""
    display = F.when(F.col("image_available"), F.col("thumbnail_path")).otherwise(F.col("image_ref"))
    return row.select("sample_id", "species", "depth_m", "image_available", "has_asv",
                      "env_temperature", display.alias("display_image"))


def sample_detail(row: DataFrame, shares: DataFrame) -> DataFrame:
    """One sample's fields beside each of its top variants and their shares."""
    return row.select("sample_id", "species", "depth_m").join(shares, "sample_id", "inner").select(
        "sample_id", "species", "depth_m", "asv_id", "abundance", "rank", "percent")


def map_points(df: DataFrame, diversity: DataFrame, limit: int = MAP_POINT_LIMIT) -> DataFrame:
    """The first ``limit`` geolocated rows by sample_id, with richness for colour or size."""
    order = [F.col(c).asc_nulls_last() for c in ORDER_COLUMNS]
    first = geolocated(df).orderBy(*order).limit(limit)
    # The chosen ids (at most ``limit``) are broadcast to narrow the diversity
    # side before the join; Spark pushes that semi join below the aggregation.
    ids = first.select("sample_id").distinct()
    richness = diversity.join(F.broadcast(ids), "sample_id", "left_semi").select(
        "sample_id", F.col("asv_count").alias("richness"))
    joined = first.join(richness, "sample_id", "left")
    return joined.select("sample_id", "latitude", "longitude", "species", "depth_m",
                         "collection_date", "richness")
