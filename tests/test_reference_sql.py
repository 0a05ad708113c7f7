"""Every query with a reference SQL text gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from benthica.operators import abundance, assets, grid, integration, taxa, validation
from benthica.operators.cleaning import CLEAN_SAMPLES_SQL
from benthica.plans import catalog
from compare import assert_same, duck

CASES = {
    "clean_samples": CLEAN_SAMPLES_SQL,
    "validate_samples": validation.VALIDATE_SAMPLES_SQL,
    "quarantine_samples": validation.QUARANTINE_SAMPLES_SQL,
    "validation_summary": validation.VALIDATION_SUMMARY_SQL,
    "reason_counts": validation.REASON_COUNTS_SQL,
    "acceptance_gate": validation.ACCEPTANCE_GATE_SQL,
    "duplicate_sample_ids": validation.DUPLICATE_SAMPLE_IDS_SQL,
    "shared_samples": validation.SHARED_SAMPLES_SQL,
    "distinct_species": validation.DISTINCT_SPECIES_SQL,
    "ingest_samples": catalog.INGEST_SAMPLES_SQL,
    "variant_taxonomy": abundance.VARIANT_TAXONOMY_SQL,
    "clean_counts": abundance.CLEAN_COUNTS_SQL,
    "phylum_abundance": abundance.PHYLUM_ABUNDANCE_SQL,
    "alpha_diversity": abundance.ALPHA_DIVERSITY_SQL,
    "diversity_by_depth": abundance.DIVERSITY_BY_DEPTH_SQL,
    "species_diversity": abundance.SPECIES_DIVERSITY_SQL,
    "top_variants": abundance.TOP_VARIANTS_SQL,
    "relative_abundance": abundance.RELATIVE_ABUNDANCE_SQL,
    "top_variant_stats": abundance.TOP_VARIANT_STATS_SQL,
    "diversity_histograms": abundance.DIVERSITY_HISTOGRAMS_SQL,
    "image_listing": assets.IMAGE_LISTING_SQL,
    "pending_thumbnails": assets.PENDING_THUMBNAILS_SQL,
    "make_thumbnails": catalog.MAKE_THUMBNAILS_SQL,
    "thumbnail_stream": catalog.MAKE_THUMBNAILS_SQL,
    "ingest_samples_stream": validation.VALIDATE_SAMPLES_SQL,
    "refresh_survey": catalog.SURVEY_ROWS_SQL,
    "survey_view": integration.SURVEY_VIEW_SQL,
    "integrate_samples": catalog.SURVEY_ROWS_SQL,
    "read_processed": catalog.READ_PROCESSED_SQL,
    "integration_report": integration.INTEGRATION_REPORT_SQL,
    "dangling_thumbnails": catalog.DANGLING_THUMBNAILS_SQL,
    "select_columns": catalog.SURVEY_ROWS_SQL,
    "search_samples": catalog.SEARCH_SAMPLES_SQL,
    "filter_presence": catalog.FILTER_PRESENCE_SQL,
    "apply_filters": catalog.APPLY_FILTERS_SQL,
    "geolocated": catalog.GEOLOCATED_SQL,
    "sort_samples": catalog.SORT_SAMPLES_SQL,
    "paginate": catalog.PAGINATE_SQL,
    "explorer_page": catalog.EXPLORER_PAGE_SQL,
    "result_counts": catalog.RESULT_COUNTS_SQL,
    "filter_species": catalog.FILTER_SPECIES_SQL,
    "filter_depth": catalog.FILTER_DEPTH_SQL,
    "filter_dates": catalog.FILTER_DATES_SQL,
    "filter_bbox": catalog.FILTER_BBOX_SQL,
    "map_points": catalog.MAP_POINTS_SQL,
    "lookup_sample": catalog.LOOKUP_SAMPLE_SQL,
    "sample_metadata": catalog.SAMPLE_METADATA_SQL,
    "sample_overview": catalog.SAMPLE_OVERVIEW_SQL,
    "sample_detail": catalog.SAMPLE_DETAIL_SQL,
    "dataset_summary": catalog.DATASET_SUMMARY_SQL,
    "coverage_kpis": catalog.COVERAGE_KPIS_SQL,
    "filter_domains": catalog.FILTER_DOMAINS_SQL,
    "species_counts": catalog.SPECIES_COUNTS_SQL,
    "top_species": catalog.TOP_SPECIES_SQL,
    "depth_histogram": catalog.DEPTH_HISTOGRAM_SQL,
    "monthly_counts": catalog.MONTHLY_COUNTS_SQL,
    "geo_extent": catalog.GEO_EXTENT_SQL,
    "describe_columns": catalog.DESCRIBE_COLUMNS_SQL,
    "describe_dates": catalog.DESCRIBE_DATES_SQL,
    "filtered_species_counts": catalog.FILTERED_SPECIES_COUNTS_SQL,
    "filtered_diversity_by_depth": catalog.FILTERED_DIVERSITY_BY_DEPTH_SQL,
    "quality_checks": catalog.QUALITY_CHECKS_SQL,
    "load_grid": grid.LOAD_GRID_SQL,
    "grid_catalog": grid.GRID_CATALOG_SQL,
    "grid_slice": grid.GRID_SLICE_SQL,
    "grid_stats": grid.GRID_STATS_SQL,
    "grid_spatial_mean": grid.GRID_SPATIAL_MEAN_SQL,
    "reconcile_taxa": taxa.RECONCILE_TAXA_SQL,
    "taxon_match_rate": taxa.TAXON_MATCH_RATE_SQL,
    "acceptance_report": catalog.ACCEPTANCE_REPORT_SQL,
    "acceptance_checks": catalog.ACCEPTANCE_CHECKS_SQL,
    "export_csv": catalog.EXPORT_CSV_SQL,
    "export_json": catalog.EXPORT_JSON_SQL,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", list(CASES))
def test_query_matches_reference_sql(spark, sf001, con, name):
    assert_same(getattr(catalog, name)(spark, sf001), con, CASES[name])
