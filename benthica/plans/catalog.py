"""Every survey query as a function of a Spark session and a table folder.

The folder holds the survey's tables (``survey_samples``, ``asv_counts``,
``image_files``, ``thumbnail_index``, ``env_cells``, ``taxon_checklist``).
Queries over raw rows (cleaning, validation, counts, grid) are lazy plans
over those tables. Queries over the survey view read the unified table that
the pipeline last wrote into the folder's workspace (under the shared
checkpoint folder), running the pipeline first when it has not run on the
tables' present files; the refresh job rebuilds it. Jobs with outputs write them into the
workspace and return what they wrote, read back.

Queries that take user parameters (a filter spec, a page, a sample id) are
run here with the example parameters below; parameters that must name real
values (species, a sample id) are taken from the data by small aggregations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benthica.operators import (abundance, areas, assets, cleaning, environment, explore, grid, heatwaves, integration,
                                network, occurrences, outliers, reports, sites, stats, taxa, totals, validation)
from benthica.plans import jobs
from benthica.sinks.files import read_csv, read_json, read_tsv, write_csv, write_json, write_report, write_tsv
from benthica.sources.files import read_processed as read_processed_rows
from benthica.sources.tables import (CHECKLIST, COUNTS, GRID, IMAGES, MATRIX_LINES, SAMPLES, SHEETS, THUMBNAILS,
                                     arriving_files, read_table, table_path)
from benthica.workspace import checkpointed, current_run, files_version, fresh_folder, publish, read_parquet_or_none, workspace
from benthica.operators.abundance import ALPHA_BODY_SQL, TOP_BODY_SQL, histogram_sql
from benthica.operators.assets import DECODABLE_SQL
from benthica.operators.grid import LOAD_GRID_BODY_SQL
from benthica.operators.integration import ORDER_COLUMNS, SURVEY_VIEWS
from benthica.operators.taxa import RECONCILE_BODY_SQL
from benthica.operators.validation import VALIDATE_SAMPLES_SQL, VALIDATED_VIEWS
from benthica.sqlref import with_views
from benthica.streaming import ingest as ingest_stream
from benthica.streaming import thumbnails as thumbnail_streams
from benthica.streaming import weekly

# Example parameters of the parameterised queries.
EXAMPLE_SPECIES_COUNT = 3
EXAMPLE_DEPTH = (20.0, 120.0)
EXAMPLE_DATES = (dt.date(2021, 3, 1), dt.date(2022, 6, 30))
EXAMPLE_LATITUDE = (-30.0, 30.0)
EXAMPLE_LONGITUDE = (-90.0, 90.0)
EXAMPLE_PATTERN = r"smp-0000001[0-9]{2}$|ensis\b"
EXAMPLE_SORT = ("depth_m", False)
EXAMPLE_PAGE = dict(by="species", ascending=True, page=3, size=50)
EXAMPLE_STATISTICS = explore.FilterSpec(depth=(0.0, 200.0), has_asv=True)
EXAMPLE_DATE_FORMATS = ("dd/MM/yyyy",)
EXAMPLE_TIMED_VARIABLE = "chlorophyll_a"
EXAMPLE_EXPLORER = dict(by="depth_m", ascending=False, page=2, size=50)


# Inputs ---------------------------------------------------------------------

def _raw(spark, d):
    return read_table(spark, d, SAMPLES)


def _clean(spark, d):
    return cleaning.clean_samples(_raw(spark, d))


def _validated(spark, d):
    return validation.validate_samples(_clean(spark, d), read_table(spark, d, IMAGES))


def _valid(spark, d):
    return _validated(spark, d).where(F.col("is_valid"))


def _clean_counts(spark, d):
    return abundance.clean_counts(read_table(spark, d, COUNTS))


def _alpha(spark, d):
    return abundance.alpha_diversity(_clean_counts(spark, d))


def _top(spark, d):
    return abundance.top_variants(_clean_counts(spark, d))


# Raised whenever the pipeline's code gives other tables for the same input.
PIPELINE_VERSION = 2


def _pipeline_root(spark, d) -> str:
    """The pipeline's folder for the present input files, so that changed input is never answered from old tables."""
    files = files_version(spark, [table_path(d, t) for t in (SAMPLES, COUNTS, IMAGES, THUMBNAILS)])
    return f"{workspace(spark, d)}/pipeline-{PIPELINE_VERSION}-{files}"


def _run_pipeline(spark, d) -> DataFrame:
    return jobs.run_pipeline(spark, _raw(spark, d), read_table(spark, d, COUNTS),
                             read_table(spark, d, IMAGES), read_table(spark, d, THUMBNAILS),
                             _pipeline_root(spark, d), table=_catalog_table(spark, d))


def _catalog_table(spark, d) -> str:
    return f"{jobs.DEFAULT_TABLE}_{workspace(spark, d)[-16:]}"


def _current(spark, d) -> str:
    """The folder of the current pipeline run, made first if there is none."""
    root = _pipeline_root(spark, d)
    if current_run(spark, root) is None:
        _run_pipeline(spark, d)
    return current_run(spark, root)


def _unified(spark, d) -> DataFrame:
    return spark.read.parquet(jobs.IntegrationPaths(f"{_current(spark, d)}/integrate").unified)


def _survey(spark, d) -> DataFrame:
    return integration.survey_view(_unified(spark, d))


def _made(spark, d) -> DataFrame:
    _current(spark, d)
    store = read_parquet_or_none(spark, jobs.thumbnail_store(_pipeline_root(spark, d)))
    return assets.thumbnail_names(read_table(spark, d, THUMBNAILS), store)


def _grid(spark, d):
    return grid.load_grid(read_table(spark, d, GRID))


def example_species(survey: DataFrame, k: int = EXAMPLE_SPECIES_COUNT) -> tuple[str, ...]:
    """The k most frequent species names, the usual choice in a species filter."""
    return tuple(r["species"] for r in stats.top_species(stats.species_counts(survey), k).collect())


def example_spec(survey: DataFrame) -> explore.FilterSpec:
    """A filter spec that sets every filter."""
    return explore.FilterSpec(species=example_species(survey), depth=(5.0, 150.0),
                              date_range=(dt.date(2019, 6, 1), dt.date(2024, 6, 30)),
                              latitude=(-60.0, 60.0), longitude=(-120.0, 160.0),
                              search=r"[aeiou]{2}", has_images=False, has_asv=True, has_coordinates=True)


def example_sample_id(survey: DataFrame) -> str | None:
    """A sample id to show: the smallest repeated id, else the smallest id."""
    repeated = survey.groupBy("sample_id").count().where(F.col("count") > 1).agg(F.min("sample_id")).first()[0]
    return repeated if repeated is not None else survey.agg(F.min("sample_id")).first()[0]


# Cleaning and validation ------------------------------------------------------

def clean_samples(spark: SparkSession, d: str) -> DataFrame:
    return _clean(spark, d)


def sample_headers(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.sample_headers(spark, _raw(spark, d))


def validate_samples(spark: SparkSession, d: str) -> DataFrame:
    return _validated(spark, d)


def quarantine_samples(spark: SparkSession, d: str) -> DataFrame:
    return validation.quarantine_samples(_validated(spark, d))


def validation_summary(spark: SparkSession, d: str) -> DataFrame:
    return validation.validation_summary(validation.judge_rows(_clean(spark, d)))


def reason_counts(spark: SparkSession, d: str) -> DataFrame:
    return validation.reason_counts(_validated(spark, d))


def acceptance_gate(spark: SparkSession, d: str) -> DataFrame:
    return validation.acceptance_gate(validation.judge_rows(_clean(spark, d)))


def duplicate_sample_ids(spark: SparkSession, d: str) -> DataFrame:
    return validation.duplicate_sample_ids(_clean(spark, d))


def shared_samples(spark: SparkSession, d: str) -> DataFrame:
    return validation.shared_samples(_valid(spark, d), read_table(spark, d, COUNTS))


def distinct_species(spark: SparkSession, d: str) -> DataFrame:
    return validation.distinct_species(_valid(spark, d))


def provenance_record(spark: SparkSession, d: str) -> DataFrame:
    folder = fresh_folder(spark, d, "provenance")
    record = reports.provenance_record(_validated(spark, d), "ingest_samples",
                                       reports.runtime_description(spark))
    write_report(record, folder)
    return read_json(spark, folder, reports.PROVENANCE_SCHEMA)


def ingest_samples(spark: SparkSession, d: str) -> DataFrame:
    return jobs.run_ingest(spark, _raw(spark, d), read_table(spark, d, IMAGES), read_table(spark, d, COUNTS),
                           fresh_folder(spark, d, "ingest"), checklist=read_table(spark, d, CHECKLIST),
                           table=_catalog_table(spark, d))


def release_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Quarantined rows reread with day-first dates; the written valid and quarantined rows are updated."""
    root = fresh_folder(spark, d, "release")
    run = f"{root}/ingest"
    jobs.run_ingest(spark, _raw(spark, d), read_table(spark, d, IMAGES), None, run, table=None)
    publish(spark, root, run)
    return jobs.release_quarantined(spark, root, EXAMPLE_DATE_FORMATS)


def _imported(spark, d) -> DataFrame:
    return jobs.import_sheets(spark, read_table(spark, d, SHEETS), read_table(spark, d, IMAGES),
                              fresh_folder(spark, d, "import"), EXAMPLE_DATE_FORMATS).drop("received_at", "columns")


def import_sheets(spark: SparkSession, d: str) -> DataFrame:
    """The records of all submitted sheet files, cleaned and validated together."""
    return _imported(spark, d)


def update_survey(spark: SparkSession, d: str) -> DataFrame:
    """What the submitted sheets changed for each sample of the stored survey, in a new store."""
    return jobs.update_survey(spark, _valid(spark, d), read_table(spark, d, SHEETS), read_table(spark, d, IMAGES),
                              fresh_folder(spark, d, "update"), EXAMPLE_DATE_FORMATS)


def consolidate_samples(spark: SparkSession, d: str) -> DataFrame:
    return validation.consolidate_samples(_valid(spark, d))


# Counts and diversity -----------------------------------------------------------

def variant_taxonomy(spark: SparkSession, d: str) -> DataFrame:
    return abundance.variant_taxonomy(read_table(spark, d, COUNTS))


def phylum_abundance(spark: SparkSession, d: str) -> DataFrame:
    counts = read_table(spark, d, COUNTS)
    return abundance.phylum_abundance(abundance.clean_counts(counts), abundance.variant_taxonomy(counts))


def read_count_matrix(spark: SparkSession, d: str) -> DataFrame:
    return abundance.read_count_matrices(read_table(spark, d, MATRIX_LINES))


def add_count_matrices(spark: SparkSession, d: str) -> DataFrame:
    """The stored counts with every submitted matrix added, in a new store."""
    return jobs.add_count_matrices(spark, read_table(spark, d, COUNTS), read_table(spark, d, MATRIX_LINES),
                                   fresh_folder(spark, d, "counts"))


def survey_totals(spark: SparkSession, d: str) -> DataFrame:
    """Reads and samples by area, month and phylum with subtotals, from a new store of all months."""
    counts, store = read_table(spark, d, COUNTS), fresh_folder(spark, d, "totals")
    totals.add_months(totals.month_totals(_valid(spark, d), abundance.clean_counts(counts), abundance.variant_taxonomy(counts)), store)
    return totals.survey_totals(totals.stored_months(spark, store))


def biodiversity_atlas(spark: SparkSession, d: str) -> DataFrame:
    return areas.biodiversity_atlas(_valid(spark, d), read_table(spark, d, CHECKLIST))


def sampling_sites(spark: SparkSession, d: str) -> DataFrame:
    return sites.sampling_sites(_valid(spark, d))


def species_outliers(spark: SparkSession, d: str) -> DataFrame:
    return outliers.species_outliers(_valid(spark, d), read_table(spark, d, CHECKLIST))


def variant_network(spark: SparkSession, d: str) -> DataFrame:
    return network.variant_network(_clean_counts(spark, d))


def community_similarity(spark: SparkSession, d: str) -> DataFrame:
    return areas.community_similarity(_valid(spark, d), _clean_counts(spark, d))


def clean_counts(spark: SparkSession, d: str) -> DataFrame:
    return _clean_counts(spark, d)


def alpha_diversity(spark: SparkSession, d: str) -> DataFrame:
    return _alpha(spark, d)


def diversity_by_depth(spark: SparkSession, d: str) -> DataFrame:
    return abundance.diversity_by_depth(_valid(spark, d), _alpha(spark, d))


def species_diversity(spark: SparkSession, d: str) -> DataFrame:
    return abundance.species_diversity(_valid(spark, d), _alpha(spark, d))


def top_variants(spark: SparkSession, d: str) -> DataFrame:
    return _top(spark, d)


def relative_abundance(spark: SparkSession, d: str) -> DataFrame:
    return abundance.relative_abundance(_top(spark, d))


def top_variant_stats(spark: SparkSession, d: str) -> DataFrame:
    return abundance.top_variant_stats(_top(spark, d))


def diversity_histograms(spark: SparkSession, d: str) -> DataFrame:
    return abundance.diversity_histograms(_alpha(spark, d))


# Photos and thumbnails ----------------------------------------------------------

def image_listing(spark: SparkSession, d: str) -> DataFrame:
    return assets.image_listing(read_table(spark, d, IMAGES))


def pending_thumbnails(spark: SparkSession, d: str) -> DataFrame:
    index = read_table(spark, d, THUMBNAILS)
    return assets.pending_thumbnails(read_table(spark, d, IMAGES), assets.thumbnail_names(index))


def make_thumbnails(spark: SparkSession, d: str) -> DataFrame:
    """One run of the thumbnail job against a new, empty store."""
    folder = fresh_folder(spark, d, "thumbnails")
    return assets.make_thumbnails(spark, read_table(spark, d, IMAGES), read_table(spark, d, THUMBNAILS),
                                  f"{folder}/store", f"{folder}/run")


def dangling_thumbnails(spark: SparkSession, d: str) -> DataFrame:
    return assets.dangling_thumbnails(_survey(spark, d), _made(spark, d))


# Unified table and survey view --------------------------------------------------

def integrate_samples(spark: SparkSession, d: str) -> DataFrame:
    return jobs.run_integration(spark, _valid(spark, d), read_table(spark, d, COUNTS), read_table(spark, d, IMAGES),
                                read_table(spark, d, THUMBNAILS), fresh_folder(spark, d, "integrate"),
                                jobs.thumbnail_store(_pipeline_root(spark, d)))


def refresh_survey(spark: SparkSession, d: str) -> DataFrame:
    return _run_pipeline(spark, d)


def survey_view(spark: SparkSession, d: str) -> DataFrame:
    return _survey(spark, d)


def read_processed(spark: SparkSession, d: str) -> DataFrame:
    root = _current(spark, d)
    return read_processed_rows(spark, jobs.IngestPaths(f"{root}/ingest").valid_csv,
                               jobs.IntegrationPaths(f"{root}/integrate").unified)


def integration_report(spark: SparkSession, d: str) -> DataFrame:
    return integration.integration_report(_unified(spark, d))


def select_columns(spark: SparkSession, d: str) -> DataFrame:
    return explore.select_columns(_survey(spark, d), [])


# Filters and pages --------------------------------------------------------------

def search_samples(spark: SparkSession, d: str) -> DataFrame:
    return explore.search_samples(_survey(spark, d), EXAMPLE_PATTERN)


def filter_presence(spark: SparkSession, d: str) -> DataFrame:
    return explore.filter_presence(_survey(spark, d), images=True, asv=True, coordinates=False)


def apply_filters(spark: SparkSession, d: str) -> DataFrame:
    survey = _survey(spark, d)
    return explore.apply_filters(survey, example_spec(survey))


def geolocated(spark: SparkSession, d: str) -> DataFrame:
    return explore.geolocated(_survey(spark, d))


def sort_samples(spark: SparkSession, d: str) -> DataFrame:
    return explore.sort_samples(_survey(spark, d), *EXAMPLE_SORT)


def paginate(spark: SparkSession, d: str) -> DataFrame:
    return explore.paginate(_survey(spark, d), **EXAMPLE_PAGE)


def explorer_page(spark: SparkSession, d: str) -> DataFrame:
    survey = _survey(spark, d)
    return explore.explorer_page(survey, example_spec(survey), **EXAMPLE_EXPLORER)


def result_counts(spark: SparkSession, d: str) -> DataFrame:
    survey = _survey(spark, d)
    return explore.result_counts(survey, example_spec(survey))


def filter_species(spark: SparkSession, d: str) -> DataFrame:
    survey = _survey(spark, d)
    return explore.filter_species(survey, example_species(survey))


def filter_depth(spark: SparkSession, d: str) -> DataFrame:
    return explore.filter_depth(_survey(spark, d), *EXAMPLE_DEPTH)


def filter_dates(spark: SparkSession, d: str) -> DataFrame:
    return explore.filter_dates(_survey(spark, d), *EXAMPLE_DATES)


def filter_bbox(spark: SparkSession, d: str) -> DataFrame:
    return explore.filter_bbox(_survey(spark, d), EXAMPLE_LATITUDE, EXAMPLE_LONGITUDE)


def map_points(spark: SparkSession, d: str) -> DataFrame:
    return explore.map_points(_survey(spark, d), _alpha(spark, d))


# One sample ---------------------------------------------------------------------

def _sample_row(spark, d) -> DataFrame:
    survey = _survey(spark, d)
    return explore.lookup_sample(survey, example_sample_id(survey))


def lookup_sample(spark: SparkSession, d: str) -> DataFrame:
    return _sample_row(spark, d)


def sample_metadata(spark: SparkSession, d: str) -> DataFrame:
    return explore.sample_metadata(_sample_row(spark, d))


def sample_overview(spark: SparkSession, d: str) -> DataFrame:
    return explore.sample_overview(_sample_row(spark, d))


def sample_detail(spark: SparkSession, d: str) -> DataFrame:
    row = _sample_row(spark, d)
    shares = abundance.relative_abundance(abundance.top_variants(
        _clean_counts(spark, d).join(row.select("sample_id"), "sample_id", "left_semi")))
    return explore.sample_detail(row, shares)


# Statistics ---------------------------------------------------------------------

def dataset_summary(spark: SparkSession, d: str) -> DataFrame:
    return stats.dataset_summary(_survey(spark, d))


def coverage_kpis(spark: SparkSession, d: str) -> DataFrame:
    return stats.coverage_kpis(_survey(spark, d))


def filter_domains(spark: SparkSession, d: str) -> DataFrame:
    return stats.filter_domains(_survey(spark, d))


def species_counts(spark: SparkSession, d: str) -> DataFrame:
    return stats.species_counts(_survey(spark, d))


def top_species(spark: SparkSession, d: str) -> DataFrame:
    return stats.top_species(stats.species_counts(_survey(spark, d)))


def depth_histogram(spark: SparkSession, d: str) -> DataFrame:
    return stats.depth_histogram(_survey(spark, d))


def monthly_counts(spark: SparkSession, d: str) -> DataFrame:
    return stats.monthly_counts(_survey(spark, d))


def geo_extent(spark: SparkSession, d: str) -> DataFrame:
    return stats.geo_extent(explore.geolocated(_survey(spark, d)))


def correlation_matrix(spark: SparkSession, d: str) -> DataFrame:
    return stats.correlation_matrix(_survey(spark, d), stats.variant_names(_clean_counts(spark, d)))


def describe_columns(spark: SparkSession, d: str) -> DataFrame:
    return stats.describe_columns(_survey(spark, d), stats.variant_names(_clean_counts(spark, d)))


def filtered_correlation_matrix(spark: SparkSession, d: str) -> DataFrame:
    rows = explore.apply_filters(_survey(spark, d), EXAMPLE_STATISTICS)
    return stats.correlation_matrix(rows, stats.variant_names(_clean_counts(spark, d)))


def filtered_describe_columns(spark: SparkSession, d: str) -> DataFrame:
    rows = explore.apply_filters(_survey(spark, d), EXAMPLE_STATISTICS)
    return stats.describe_columns(rows, stats.variant_names(_clean_counts(spark, d)))


def describe_columns_approx(spark: SparkSession, d: str) -> DataFrame:
    return stats.describe_columns_approx(_survey(spark, d), stats.variant_names(_clean_counts(spark, d)))


def describe_dates(spark: SparkSession, d: str) -> DataFrame:
    return stats.describe_dates(_survey(spark, d))


def filtered_species_counts(spark: SparkSession, d: str) -> DataFrame:
    survey = _survey(spark, d)
    return stats.species_counts(explore.apply_filters(survey, example_spec(survey)))


def filtered_diversity_by_depth(spark: SparkSession, d: str) -> DataFrame:
    survey = _survey(spark, d)
    rows = explore.apply_filters(survey, example_spec(survey))
    ids = rows.groupBy("sample_id").agg(F.min("depth_m").alias("depth_m"))
    return ids.join(_alpha(spark, d), "sample_id", "inner").select(
        "sample_id", "depth_m", "shannon", "simpson", "asv_count")


def quality_checks(spark: SparkSession, d: str) -> DataFrame:
    return stats.quality_checks(_survey(spark, d))


# Grid -----------------------------------------------------------------------------

def load_grid(spark: SparkSession, d: str) -> DataFrame:
    return _grid(spark, d)


def grid_catalog(spark: SparkSession, d: str) -> DataFrame:
    return grid.grid_catalog(read_table(spark, d, GRID))


def grid_slice(spark: SparkSession, d: str) -> DataFrame:
    return grid.grid_slice(_grid(spark, d), cells=read_table(spark, d, GRID))


def timed_grid_slice(spark: SparkSession, d: str) -> DataFrame:
    return grid.timed_grid_slice(read_table(spark, d, GRID), EXAMPLE_TIMED_VARIABLE)


def regrid_environment(spark: SparkSession, d: str) -> DataFrame:
    return grid.regrid(_grid(spark, d))


def marine_heatwaves(spark: SparkSession, d: str) -> DataFrame:
    return heatwaves.marine_heatwaves(read_table(spark, d, GRID))


def heatwave_samples(spark: SparkSession, d: str) -> DataFrame:
    cells = read_table(spark, d, GRID)
    return heatwaves.heatwave_samples(_valid(spark, d), cells, heatwaves.marine_heatwaves(cells))


def match_environment(spark: SparkSession, d: str) -> DataFrame:
    return environment.match_environment(_valid(spark, d), read_table(spark, d, GRID))


def grid_stats(spark: SparkSession, d: str) -> DataFrame:
    return grid.grid_stats(_grid(spark, d))


def grid_spatial_mean(spark: SparkSession, d: str) -> DataFrame:
    return grid.grid_spatial_mean(_grid(spark, d))


# Taxa and reports -------------------------------------------------------------------

def reconcile_taxa(spark: SparkSession, d: str) -> DataFrame:
    folder = fresh_folder(spark, d, "taxon_map")
    write_json(taxa.reconcile_taxa(_valid(spark, d), read_table(spark, d, CHECKLIST)), folder)
    return read_json(spark, folder, "species string, usage_key bigint, matched_name string, status string, "
                                    "accepted_key bigint, matched boolean")


def correct_species_names(spark: SparkSession, d: str) -> DataFrame:
    """Likely meanings of the misspelt species names in stored and submitted rows."""
    species = _valid(spark, d).select("species").unionByName(_imported(spark, d).where("is_valid").select("species"))
    return taxa.correct_species_names(species, read_table(spark, d, CHECKLIST))


def taxon_match_rate(spark: SparkSession, d: str) -> DataFrame:
    return taxa.taxon_match_rate(taxa.reconcile_taxa(_valid(spark, d), read_table(spark, d, CHECKLIST)))


def acceptance_report(spark: SparkSession, d: str) -> DataFrame:
    folder = fresh_folder(spark, d, "acceptance_report")
    report = reports.acceptance_report(_validated(spark, d), _survey(spark, d))
    write_report(report, folder)
    return read_json(spark, folder, "total_samples bigint, invalid_samples bigint, valid_fraction double, "
                                    "criterion_valid_fraction boolean, unified_exists boolean, "
                                    "missing_images bigint")


def acceptance_checks(spark: SparkSession, d: str) -> DataFrame:
    survey = _survey(spark, d)
    rate = taxa.taxon_match_rate(taxa.reconcile_taxa(_valid(spark, d), read_table(spark, d, CHECKLIST)))
    dangling = assets.dangling_thumbnails(survey, _made(spark, d))
    grid_rows = _grid(spark, d) if read_parquet_or_none(spark, table_path(d, GRID)) is not None else None
    return reports.acceptance_checks(_validated(spark, d), rate, survey, dangling, grid_rows)


# Exports ----------------------------------------------------------------------------

EXPORT_SCHEMA = ("sample_id string, collection_date string, latitude double, longitude double, "
                 "depth_m double, species string, image_ref string, asv_table_ref string, "
                 "env_temperature double, remarks string, collection_date_parsed timestamp_ntz, "
                 "invalid_reasons string, thumbnail_path string, image_available boolean, "
                 "has_coordinates boolean, has_asv boolean")


def export_csv(spark: SparkSession, d: str) -> DataFrame:
    survey = _survey(spark, d)
    folder = fresh_folder(spark, d, "export_csv")
    write_csv(explore.apply_filters(survey, example_spec(survey)).drop("asv_counts"), folder)
    return read_csv(spark, folder, EXPORT_SCHEMA)


def export_json(spark: SparkSession, d: str) -> DataFrame:
    survey = _survey(spark, d)
    folder = fresh_folder(spark, d, "export_json")
    write_json(explore.apply_filters(survey, example_spec(survey)), folder)
    return read_json(spark, folder, EXPORT_SCHEMA + ", asv_counts map<string,bigint>")


def publish_occurrences(spark: SparkSession, d: str) -> DataFrame:
    """The survey as occurrence records, written as tab-separated text beside the list of samples held back."""
    counts, folder = read_table(spark, d, COUNTS), fresh_folder(spark, d, "occurrences")
    samples = checkpointed(consolidate_samples(spark, d))
    records = occurrences.occurrence_records(samples, abundance.clean_counts(counts), abundance.variant_taxonomy(counts),
                                             read_table(spark, d, CHECKLIST))
    write_tsv(records, f"{folder}/occurrence")
    write_tsv(occurrences.held_back(samples), f"{folder}/held_back")
    return read_tsv(spark, f"{folder}/occurrence", occurrences.RECORD_SCHEMA)


# Streams ------------------------------------------------------------------------------

def ingest_samples_stream(spark: SparkSession, d: str) -> DataFrame:
    """The sample sheet ingested as a stream of arriving files, from a new checkpoint."""
    out = fresh_folder(spark, d, "ingest_stream")
    ingest_stream.run_ingest_stream(spark, arriving_files(d, SAMPLES), read_table(spark, d, IMAGES), out)
    return ingest_stream.publish_ingested(spark, out)


def weekly_counts_stream(spark: SparkSession, d: str) -> DataFrame:
    """Samples per week of collection, counted as the sheet files arrive, from a new checkpoint."""
    out = fresh_folder(spark, d, "weekly_counts")
    weekly.run_weekly_counts(spark, arriving_files(d, SHEETS), out, EXAMPLE_DATE_FORMATS)
    return weekly.weekly_counts(spark, out)


def thumbnail_stream(spark: SparkSession, d: str) -> DataFrame:
    """Thumbnails made as the photo listing arrives as a stream, from a new checkpoint."""
    out = fresh_folder(spark, d, "thumbnail_stream")
    thumbnail_streams.run_thumbnail_stream(spark, arriving_files(d, IMAGES), read_table(spark, d, THUMBNAILS), out)
    return thumbnail_streams.stream_results(spark, out)


# Reference SQL ------------------------------------------------------------------------
# What each query returns, over the input tables as views under their own
# names, with the example parameters above.



def _order_sql(by: str | None = None, ascending: bool = True) -> str:
    if by is None:
        return ", ".join(f"{c} ASC NULLS LAST" for c in ORDER_COLUMNS)
    rest = (["sample_id"] if by != "sample_id" else []) + [c for c in ORDER_COLUMNS if c not in (by, "sample_id")]
    return ", ".join([f"{by} {'ASC' if ascending else 'DESC'} NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in rest])


def _search_sql(pattern: str) -> str:
    quoted = pattern.replace("'", "''")
    return (f"(coalesce(regexp_matches(sample_id, '{quoted}', 'i'), false) "
            f"OR coalesce(regexp_matches(species, '{quoted}', 'i'), false))")


_TOP3_SQL = f"""SELECT species FROM (SELECT species, count(*) AS n FROM survey WHERE species IS NOT NULL
GROUP BY species) AS c ORDER BY n DESC, species LIMIT {EXAMPLE_SPECIES_COUNT}"""
_SPEC_SQL = ("species IN (SELECT species FROM top_names) AND depth_m BETWEEN 5 AND 150 "
             "AND collection_date_parsed BETWEEN TIMESTAMP '2019-06-01' AND TIMESTAMP '2024-06-30' "
             "AND latitude BETWEEN -60 AND 60 AND longitude BETWEEN -120 AND 160 "
             f"AND {_search_sql('[aeiou]{2}')} AND has_asv AND has_coordinates")
_FILTERED_VIEWS = SURVEY_VIEWS + [("top_names", _TOP3_SQL),
                                  ("filtered", f"SELECT * FROM survey WHERE {_SPEC_SQL}")]
_ALPHA_VIEWS = [("alpha", ALPHA_BODY_SQL)]
_CHOSEN_SQL = """SELECT coalesce((SELECT min(sample_id) FROM (SELECT sample_id FROM survey GROUP BY sample_id
HAVING count(*) > 1) AS r), (SELECT min(sample_id) FROM survey)) AS id"""
_ROW_VIEWS = SURVEY_VIEWS + [("chosen", _CHOSEN_SQL), ("sample_row", f"""
SELECT * FROM survey WHERE sample_id = (SELECT id FROM chosen) ORDER BY {_order_sql()} LIMIT 1""")]
_NOT_MAP = ", ".join(c for c in ORDER_COLUMNS)

INGEST_SAMPLES_SQL = VALIDATE_SAMPLES_SQL
SURVEY_ROWS_SQL = with_views(SURVEY_VIEWS, "SELECT * FROM survey")
READ_PROCESSED_SQL = with_views(VALIDATED_VIEWS, "SELECT * FROM validated WHERE is_valid")
SEARCH_SAMPLES_SQL = with_views(SURVEY_VIEWS, f"SELECT * FROM survey WHERE {_search_sql(EXAMPLE_PATTERN)}")
FILTER_PRESENCE_SQL = with_views(SURVEY_VIEWS, "SELECT * FROM survey WHERE image_available AND has_asv")
APPLY_FILTERS_SQL = with_views(_FILTERED_VIEWS, "SELECT * FROM filtered")
GEOLOCATED_SQL = with_views(SURVEY_VIEWS,
                            "SELECT * FROM survey WHERE latitude IS NOT NULL AND longitude IS NOT NULL")
SORT_SAMPLES_SQL = with_views(SURVEY_VIEWS, f"""
SELECT *, row_number() OVER (ORDER BY {_order_sql(*EXAMPLE_SORT)}) AS position FROM survey""")
_PAGE_LO = (EXAMPLE_PAGE["page"] - 1) * EXAMPLE_PAGE["size"]
PAGINATE_SQL = with_views(SURVEY_VIEWS, f"""
SELECT * FROM (SELECT *, row_number() OVER (ORDER BY {_order_sql(EXAMPLE_PAGE['by'], EXAMPLE_PAGE['ascending'])})
  AS position FROM survey) AS s WHERE position > {_PAGE_LO} AND position <= {_PAGE_LO + EXAMPLE_PAGE['size']}""")
_EXPLORER_LO = (EXAMPLE_EXPLORER["page"] - 1) * EXAMPLE_EXPLORER["size"]
EXPLORER_PAGE_SQL = with_views(_FILTERED_VIEWS, f"""
SELECT * FROM (SELECT *, row_number() OVER (ORDER BY
  {_order_sql(EXAMPLE_EXPLORER['by'], EXAMPLE_EXPLORER['ascending'])}) AS position FROM filtered) AS s
WHERE position > {_EXPLORER_LO} AND position <= {_EXPLORER_LO + EXAMPLE_EXPLORER['size']}""")
RESULT_COUNTS_SQL = with_views(SURVEY_VIEWS + [("top_names", _TOP3_SQL)], f"""
SELECT CAST(count_if(coalesce({_SPEC_SQL}, false)) AS BIGINT) AS matching, CAST(count(*) AS BIGINT) AS total,
  CAST(floor((count_if(coalesce({_SPEC_SQL}, false)) - 1) / 50.0) + 1 AS BIGINT) AS pages FROM survey""")
FILTER_SPECIES_SQL = with_views(SURVEY_VIEWS + [("top_names", _TOP3_SQL)],
                                "SELECT * FROM survey WHERE species IN (SELECT species FROM top_names)")
FILTER_DEPTH_SQL = with_views(SURVEY_VIEWS, f"""
SELECT * FROM survey WHERE depth_m BETWEEN {EXAMPLE_DEPTH[0]} AND {EXAMPLE_DEPTH[1]}""")
FILTER_DATES_SQL = with_views(SURVEY_VIEWS, f"""
SELECT * FROM survey WHERE collection_date_parsed BETWEEN TIMESTAMP '{EXAMPLE_DATES[0]}'
  AND TIMESTAMP '{EXAMPLE_DATES[1]}'""")
FILTER_BBOX_SQL = with_views(SURVEY_VIEWS, f"""
SELECT * FROM survey WHERE latitude BETWEEN {EXAMPLE_LATITUDE[0]} AND {EXAMPLE_LATITUDE[1]}
  AND longitude BETWEEN {EXAMPLE_LONGITUDE[0]} AND {EXAMPLE_LONGITUDE[1]}""")
MAP_POINTS_SQL = with_views(SURVEY_VIEWS + _ALPHA_VIEWS, f"""
SELECT g.sample_id, g.latitude, g.longitude, g.species, g.depth_m, g.collection_date, a.asv_count AS richness
FROM (SELECT * FROM survey WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      ORDER BY {_order_sql()} LIMIT 2000) AS g LEFT JOIN alpha a ON g.sample_id = a.sample_id""")
LOOKUP_SAMPLE_SQL = with_views(_ROW_VIEWS, "SELECT * FROM sample_row")
SAMPLE_METADATA_SQL = with_views(_ROW_VIEWS, " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS property, CAST({c} AS VARCHAR) AS value FROM sample_row"
    for i, c in enumerate(explore.METADATA_FIELDS, start=1)))
SAMPLE_OVERVIEW_SQL = with_views(_ROW_VIEWS, """
SELECT sample_id, species, depth_m, image_available, has_asv, env_temperature,
  CASE WHEN image_available THEN thumbnail_path ELSE image_ref END AS display_image FROM sample_row""")
SAMPLE_DETAIL_SQL = with_views(_ROW_VIEWS + [("top_variants", TOP_BODY_SQL)], """
SELECT r.sample_id, r.species, r.depth_m, t.asv_id, t.abundance, t.rank,
  round(100.0 * t.abundance / sum(t.abundance) OVER (PARTITION BY t.sample_id), 2) AS percent
FROM sample_row r JOIN top_variants t ON r.sample_id = t.sample_id""")
DATASET_SUMMARY_SQL = with_views(SURVEY_VIEWS, """
SELECT CAST(count(*) AS BIGINT) AS total_samples, CAST(count_if(image_available) AS BIGINT) AS samples_with_images,
  CAST(count_if(has_asv) AS BIGINT) AS samples_with_asv,
  CAST(count_if(has_coordinates) AS BIGINT) AS samples_with_coordinates,
  CAST(count(DISTINCT species) AS BIGINT) AS unique_species,
  CAST(min(collection_date_parsed) AS DATE) AS date_min, CAST(max(collection_date_parsed) AS DATE) AS date_max,
  min(depth_m) AS depth_min, max(depth_m) AS depth_max,
  min(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lat_min,
  max(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lat_max,
  min(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lon_min,
  max(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lon_max FROM survey""")
COVERAGE_KPIS_SQL = with_views(SURVEY_VIEWS, """
SELECT 100.0 * count_if(image_available) / NULLIF(count(*), 0) AS pct_images,
  100.0 * count_if(has_asv) / NULLIF(count(*), 0) AS pct_asv,
  100.0 * count_if(has_coordinates) / NULLIF(count(*), 0) AS pct_coordinates,
  avg(depth_m) AS mean_depth FROM survey""")
FILTER_DOMAINS_SQL = with_views(SURVEY_VIEWS, """
SELECT coalesce(list_sort(list(DISTINCT species) FILTER (WHERE species IS NOT NULL)), []) AS species,
  CAST(floor(min(depth_m)) AS BIGINT) AS depth_lo, CAST(ceil(max(depth_m)) AS BIGINT) AS depth_hi,
  CAST(min(collection_date_parsed) AS DATE) AS date_lo, CAST(max(collection_date_parsed) AS DATE) AS date_hi,
  min(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lat_lo,
  max(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lat_hi,
  min(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lon_lo,
  max(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lon_hi FROM survey""")
SPECIES_COUNTS_SQL = with_views(SURVEY_VIEWS, """
SELECT species, CAST(count(*) AS BIGINT) AS n FROM survey WHERE species IS NOT NULL GROUP BY species""")
TOP_SPECIES_SQL = with_views(SURVEY_VIEWS, """
SELECT CAST(row_number() OVER (ORDER BY n DESC, species) AS INTEGER) AS rank, species, n FROM (
  SELECT species, CAST(count(*) AS BIGINT) AS n FROM survey WHERE species IS NOT NULL GROUP BY species) AS c
ORDER BY n DESC, species LIMIT 10""")
DEPTH_HISTOGRAM_SQL = with_views(SURVEY_VIEWS + [("depths", "SELECT 'depth_m' AS g, depth_m FROM survey")],
                                 "SELECT bin, lower, upper, n FROM (" + histogram_sql("depths", "depth_m", "g", 20)
                                 + ") AS h")
MONTHLY_COUNTS_SQL = with_views(SURVEY_VIEWS, """
SELECT strftime(collection_date_parsed, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n FROM survey
WHERE collection_date_parsed IS NOT NULL GROUP BY month""")
GEO_EXTENT_SQL = with_views(SURVEY_VIEWS, """
SELECT CAST(count(*) AS BIGINT) AS n, min(latitude) AS lat_min, max(latitude) AS lat_max,
  max(latitude) - min(latitude) AS lat_span, min(longitude) AS lon_min, max(longitude) AS lon_max,
  max(longitude) - min(longitude) AS lon_span FROM survey WHERE latitude IS NOT NULL AND longitude IS NOT NULL""")
_DENSE_VALUES_SQL = """
SELECT 'latitude' AS col, latitude AS value FROM survey UNION ALL
SELECT 'longitude', longitude FROM survey UNION ALL SELECT 'depth_m', depth_m FROM survey UNION ALL
SELECT 'env_temperature', env_temperature FROM survey UNION ALL
SELECT v.asv_id, CAST(coalesce(c.abundance, 0) AS DOUBLE)
FROM (SELECT row_number() OVER () AS rid, sample_id FROM survey WHERE has_asv) AS s
CROSS JOIN (SELECT DISTINCT asv_id FROM clean_counts) AS v
LEFT JOIN clean_counts c ON c.sample_id = s.sample_id AND c.asv_id = v.asv_id"""
DESCRIBE_COLUMNS_SQL = with_views(SURVEY_VIEWS + [("vals", _DENSE_VALUES_SQL)], """
SELECT col AS "column", CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
  max(value) AS max FROM vals GROUP BY col""")
DESCRIBE_DATES_SQL = with_views(SURVEY_VIEWS, """
SELECT n AS count, mn AS min,
  make_timestamp(CAST(l[CAST(floor(0.25 * (n - 1)) AS BIGINT) + 1] + floor((l[CAST(ceil(0.25 * (n - 1)) AS BIGINT) + 1]
    - l[CAST(floor(0.25 * (n - 1)) AS BIGINT) + 1]) * (0.25 * (n - 1) - floor(0.25 * (n - 1)))) AS BIGINT)) AS q25,
  make_timestamp(CAST(l[CAST(floor(0.5 * (n - 1)) AS BIGINT) + 1] + floor((l[CAST(ceil(0.5 * (n - 1)) AS BIGINT) + 1]
    - l[CAST(floor(0.5 * (n - 1)) AS BIGINT) + 1]) * (0.5 * (n - 1) - floor(0.5 * (n - 1)))) AS BIGINT)) AS q50,
  make_timestamp(CAST(l[CAST(floor(0.75 * (n - 1)) AS BIGINT) + 1] + floor((l[CAST(ceil(0.75 * (n - 1)) AS BIGINT) + 1]
    - l[CAST(floor(0.75 * (n - 1)) AS BIGINT) + 1]) * (0.75 * (n - 1) - floor(0.75 * (n - 1)))) AS BIGINT)) AS q75,
  mx AS max
FROM (SELECT CAST(count(collection_date_parsed) AS BIGINT) AS n, min(collection_date_parsed) AS mn,
        max(collection_date_parsed) AS mx, list_sort(list(epoch_us(collection_date_parsed))) AS l FROM survey
      WHERE collection_date_parsed IS NOT NULL) AS d""")
FILTERED_SPECIES_COUNTS_SQL = with_views(_FILTERED_VIEWS, """
SELECT species, CAST(count(*) AS BIGINT) AS n FROM filtered WHERE species IS NOT NULL GROUP BY species""")
FILTERED_DIVERSITY_BY_DEPTH_SQL = with_views(_FILTERED_VIEWS + _ALPHA_VIEWS, """
SELECT d.sample_id, d.depth_m, a.shannon, a.simpson, a.asv_count
FROM (SELECT sample_id, min(depth_m) AS depth_m FROM filtered GROUP BY sample_id) AS d
JOIN alpha a ON d.sample_id = a.sample_id""")
QUALITY_CHECKS_SQL = with_views(SURVEY_VIEWS, """
SELECT 'ingestion' AS "check", CAST(count(*) AS DOUBLE) AS value, count(*) > 0 AS passed FROM survey
UNION ALL SELECT 'image_coverage', count_if(image_available) / greatest(count(*), 1),
  count_if(image_available) / greatest(count(*), 1) >= 0.2 FROM survey
UNION ALL SELECT 'asv_coverage', count_if(has_asv) / greatest(count(*), 1),
  count_if(has_asv) / greatest(count(*), 1) >= 0.8 FROM survey
UNION ALL SELECT 'geographic_coverage', count_if(has_coordinates) / greatest(count(*), 1),
  count_if(has_coordinates) / greatest(count(*), 1) >= 0.5 FROM survey""")
DANGLING_THUMBNAILS_SQL = with_views(SURVEY_VIEWS, """
SELECT sample_id, thumbnail_path FROM survey
WHERE image_available AND regexp_extract(thumbnail_path, '[^/]*$') NOT IN (SELECT file_name FROM thumbnails)""")
ACCEPTANCE_REPORT_SQL = with_views(SURVEY_VIEWS, """
SELECT total_samples, invalid_samples, valid_fraction, total_samples > 0 AND valid_fraction >= 0.95
  AS criterion_valid_fraction, true AS unified_exists,
  (SELECT CAST(count_if(NOT image_available) AS BIGINT) FROM survey) AS missing_images
FROM (SELECT CAST(count_if(is_valid) AS BIGINT) AS total_samples, CAST(count_if(NOT is_valid) AS BIGINT)
        AS invalid_samples, CASE WHEN count_if(is_valid) > 0 THEN
        CAST(round(CAST(count_if(is_valid) AS DECIMAL(20, 0)) / count(*), 3) AS DOUBLE) ELSE 0.0 END
        AS valid_fraction FROM validated) AS v""")
ACCEPTANCE_CHECKS_SQL = with_views(SURVEY_VIEWS + [("taxa", RECONCILE_BODY_SQL), ("grid", LOAD_GRID_BODY_SQL)], """
SELECT 'valid_fraction' AS "check", CASE WHEN f IS NULL THEN 'skip' WHEN f >= 0.95 THEN 'pass' ELSE 'fail' END
  AS status, f AS value FROM (SELECT count_if(is_valid) / NULLIF(count(*), 0) AS f FROM validated) AS a
UNION ALL SELECT 'species_match', CASE WHEN f IS NULL THEN 'skip' WHEN f >= 0.9 THEN 'pass' ELSE 'fail' END, f
  FROM (SELECT count_if(matched) / NULLIF(count(*), 0) AS f FROM taxa) AS b
UNION ALL SELECT 'image_availability', CASE WHEN f IS NULL THEN 'skip' WHEN f >= 0.2 AND (SELECT count(*) FROM
  survey WHERE image_available AND regexp_extract(thumbnail_path, '[^/]*$') NOT IN (SELECT file_name FROM thumbnails))
  = 0 THEN 'pass' ELSE 'fail' END, f
  FROM (SELECT count_if(image_available) / NULLIF(count(*), 0) AS f FROM survey) AS c
UNION ALL SELECT 'grid_loaded', CASE WHEN f >= 1 THEN 'pass' ELSE 'fail' END, f
  FROM (SELECT CAST(count(DISTINCT variable) AS DOUBLE) AS f FROM grid) AS d""")
EXPORT_CSV_SQL = with_views(_FILTERED_VIEWS, "SELECT * EXCLUDE (asv_counts) FROM filtered")
EXPORT_JSON_SQL = with_views(_FILTERED_VIEWS, "SELECT * FROM filtered")
_PNG_W = "CAST(('0x' || hex(content[17:20])) AS BIGINT)"
_PNG_H = "CAST(('0x' || hex(content[21:24])) AS BIGINT)"
MAKE_THUMBNAILS_SQL = f"""
SELECT file_name, ok, CAST(CASE WHEN ok THEN tw END AS INTEGER) AS width,
  CAST(CASE WHEN ok THEN th END AS INTEGER) AS height FROM (
  SELECT file_name, ok,
    CASE WHEN w <= 400 AND h <= 400 THEN w WHEN w > h THEN 400
         ELSE greatest(1, CASE WHEN abs(w / h - floor(400.0 * w / h) / 400) <= abs(w / h - ceil(400.0 * w / h) / 400)
                          THEN floor(400.0 * w / h) ELSE ceil(400.0 * w / h) END) END AS tw,
    CASE WHEN w <= 400 AND h <= 400 THEN h WHEN w <= h THEN 400
         ELSE greatest(1, CASE WHEN floor(400.0 * h / w) > 0 AND abs(w / h - 400 / floor(400.0 * h / w))
                               <= abs(w / h - 400 / ceil(400.0 * h / w))
                          THEN floor(400.0 * h / w) ELSE ceil(400.0 * h / w) END) END AS th
  FROM (SELECT regexp_extract(path, '[^/]*$') AS file_name, {DECODABLE_SQL} AS ok,
          CASE WHEN {DECODABLE_SQL} THEN {_PNG_W} END::DOUBLE AS w, CASE WHEN {DECODABLE_SQL} THEN {_PNG_H} END::DOUBLE AS h
        FROM image_files
        WHERE regexp_extract(path, '[^/]*$') NOT IN (SELECT file_name FROM thumbnail_index WHERE file_name IS NOT NULL))
  AS p) AS s"""
