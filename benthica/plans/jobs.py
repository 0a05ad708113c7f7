"""The survey's batch jobs: ingest, integration and the two together.

Each job reads its inputs once, writes an intermediate table to its output
folder to cut lineage (the folder lives under the cluster's shared
checkpoint folder or wherever the caller points), and derives every output
from that table, so a lost executor costs a recomputation of one stage,
never a rerun of the whole job.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benthica.operators import assets, integration, reports, taxa, updates, validation
from benthica.operators.abundance import clean_counts, read_count_matrices
from benthica.operators.cleaning import clean_samples
from benthica.sinks.files import read_csv, write_csv, write_json, write_parquet, write_report, write_table
from benthica.sources.files import VALIDATED_SCHEMA
from benthica.sources.sheets import SHEET_COLUMNS, read_sheets, rejected
from benthica.workspace import current_run, new_run, publish, read_parquet_or_none

log = logging.getLogger(__name__)

DEFAULT_TABLE = "survey_valid_samples"


@dataclass(frozen=True)
class IngestPaths:
    root: str

    @property
    def validated(self) -> str:
        return f"{self.root}/validated"

    @property
    def valid_csv(self) -> str:
        return f"{self.root}/valid_samples"

    @property
    def quarantine_csv(self) -> str:
        return f"{self.root}/quarantined_samples"

    @property
    def provenance(self) -> str:
        return f"{self.root}/provenance"

    @property
    def overlap(self) -> str:
        return f"{self.root}/shared_samples"

    @property
    def taxon_map(self) -> str:
        return f"{self.root}/taxon_map"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def table(self) -> str:
        return f"{self.root}/catalog_table"


@dataclass(frozen=True)
class IntegrationPaths:
    root: str

    @property
    def unified(self) -> str:
        return f"{self.root}/unified"

    @property
    def report(self) -> str:
        return f"{self.root}/integration_report"

    @property
    def thumbnails(self) -> str:
        return f"{self.root}/thumbnail_store"

    def thumbnail_run(self) -> str:
        return f"{self.root}/thumbnail_runs/{uuid.uuid4().hex[:12]}"


def run_together(steps: list[Callable[[], object]]) -> list[object]:
    """Runs independent Spark actions as concurrent jobs and returns their results in order.

    Each output of a job reads the same written stage, so they need not wait
    for one another; Spark schedules their tasks side by side. Every step is
    allowed to finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
    return [f.result() for f in futures]


def run_ingest(spark: SparkSession, raw: DataFrame, images: DataFrame, counts: DataFrame | None,
               out_root: str, checklist: DataFrame | None = None, enforce_gate: bool = False,
               threshold: float = validation.DEFAULT_THRESHOLD, table: str | None = DEFAULT_TABLE,
               job: str = "ingest_samples") -> DataFrame:
    """Clean, validate, quarantine and record one sample sheet; returns all validated rows.

    Writes the validated rows (Parquet), the valid and quarantined rows (CSV
    folders), the catalog table of valid rows, the provenance record, the
    count of ids shared with the count matrix and, with a checklist, the taxon
    map. The acceptance gate is checked last, after every output is written.
    """
    paths = IngestPaths(out_root)
    validated = validation.validate_samples(clean_samples(raw), images)
    write_parquet(validated, paths.validated)
    stage = spark.read.parquet(paths.validated)
    valid, invalid = validation.split_valid(stage)
    record = reports.provenance_record(stage, job, reports.runtime_description(spark))
    steps = [lambda: write_csv(valid, paths.valid_csv),
             lambda: write_csv(invalid, paths.quarantine_csv),
             lambda: write_report(record, paths.provenance),
             lambda: validation.acceptance_gate(stage, threshold).first()]
    if table:
        steps.append(lambda: write_table(valid, table, paths.table))
    if counts is not None:
        shared = validation.shared_samples(valid, counts).agg(F.count(F.lit(1)).alias("shared_samples"))
        steps.append(lambda: write_report(shared, paths.overlap))
    if checklist is not None:
        # One row per distinct species, so it grows with the data: many part files, not one report.
        steps.append(lambda: write_json(taxa.reconcile_taxa(valid, checklist), paths.taxon_map))
    gate = run_together(steps)[3]
    log.info("ingest: %s of %s rows valid", gate["valid_rows"], gate["total_rows"])
    validation.enforce_gate(gate, enforce_gate)
    return stage


def run_integration(spark: SparkSession, valid: DataFrame, counts: DataFrame, images: DataFrame,
                    index: DataFrame, out_root: str, thumbnails: str | None = None) -> DataFrame:
    """Make pending thumbnails, then build and write the unified table and its report.

    Returns the unified table as written. ``thumbnails`` is the thumbnail
    store, by default in the output folder; runs that share a store make no
    thumbnail twice.
    """
    paths = IntegrationPaths(out_root)
    store = thumbnails or paths.thumbnails
    assets.make_thumbnails(spark, images, index, store, paths.thumbnail_run())
    made = assets.thumbnail_names(index, read_parquet_or_none(spark, store))
    unified = integration.integrate_samples(valid, clean_counts(counts), made)
    write_parquet(unified.sortWithinPartitions("sample_id"), paths.unified)
    stored = spark.read.parquet(paths.unified)
    write_report(integration.integration_report(stored), paths.report)
    return stored


def thumbnail_store(out_root: str) -> str:
    """Where the pipeline runs under ``out_root`` keep their thumbnails."""
    return f"{out_root}/thumbnail_store"


def run_pipeline(spark: SparkSession, raw: DataFrame, counts: DataFrame, images: DataFrame,
                 index: DataFrame, out_root: str, checklist: DataFrame | None = None,
                 enforce_gate: bool = False, table: str | None = DEFAULT_TABLE) -> DataFrame:
    """Ingest, then integrate, in one application; returns the unified table.

    A failing ingest (a missing column, an enforced gate) stops the run
    before integration. Every run writes into its own folder under
    ``out_root`` and becomes the current one only when all of it is written:
    new readers see the new tables, and readers of an earlier run go on
    undisturbed. All runs share one thumbnail store.
    """
    run = new_run(out_root)
    stage = run_ingest(spark, raw, images, counts, f"{run}/ingest", checklist, enforce_gate, table=table)
    valid = stage.where(F.col("is_valid"))
    unified = run_integration(spark, valid, counts, images, index, f"{run}/integrate", thumbnail_store(out_root))
    publish(spark, out_root, run)
    if table:
        spark.catalog.refreshTable(table)
    return unified


def release_quarantined(spark: SparkSession, out_root: str, formats: tuple[str, ...]) -> DataFrame:
    """Rereads the quarantined rows under ``formats`` and moves those that become valid to the valid rows.

    ``out_root`` holds published runs with a valid and a quarantined CSV
    folder (``IngestPaths``). Both are written anew in a run of their own,
    which is published only when whole; a released row has then left the
    quarantine, so no rerun releases it again. Returns every row that was in
    quarantine, as reread.
    """
    source, run = IngestPaths(current_run(spark, out_root)), new_run(out_root)
    paths = IngestPaths(run)
    reread = validation.reread_dates(read_csv(spark, source.quarantine_csv, VALIDATED_SCHEMA), formats)
    write_parquet(reread, paths.validated)
    stage = spark.read.parquet(paths.validated)
    released, kept = validation.split_valid(stage)
    run_together([
        lambda: write_csv(read_csv(spark, source.valid_csv, VALIDATED_SCHEMA).unionByName(released), paths.valid_csv),
        lambda: write_csv(kept, paths.quarantine_csv)])
    publish(spark, out_root, run)
    return stage


def import_sheets(spark: SparkSession, sheets: DataFrame, images: DataFrame, out_root: str,
                  date_formats: tuple[str, ...] = ()) -> DataFrame:
    """Reads submitted sheet files, cleans and validates all their records as one sheet, and writes the outcome.

    ``sheets`` has file_name, received_at and content. Writes the valid and the quarantined
    rows (CSV folders) and the rejected files and records with the reason.
    Returns every row that was read, with its file, when that was received, the
    columns it has, and the columns of ``validate_samples``.
    """
    paths = IngestPaths(out_root)
    write_parquet(read_sheets(sheets), f"{out_root}/records")
    records = spark.read.parquet(f"{out_root}/records")
    # in a struct, the file's name is no cell that could be a missing-value marker
    raw = records.where("problem is null").select(F.struct("file_name", "received_at", "columns").alias("_file"), *SHEET_COLUMNS)
    validated = validation.validate_samples(clean_samples(raw, date_formats=date_formats), images)
    write_parquet(validated.select("_file.*", *[c for c in validated.columns if c != "_file"]), paths.validated)
    stage = spark.read.parquet(paths.validated)
    valid, invalid = validation.split_valid(stage.drop("received_at", "columns"))
    run_together([lambda: write_csv(valid, paths.valid_csv), lambda: write_csv(invalid, paths.quarantine_csv),
                  lambda: write_json(rejected(records), paths.rejected)])
    return stage


def update_survey(spark: SparkSession, stored: DataFrame, sheets: DataFrame, images: DataFrame, out_root: str,
                  date_formats: tuple[str, ...] = ()) -> DataFrame:
    """Brings the stored survey up to date with submitted sheets and returns the log of changes by sample.

    ``sheets`` has file_name, received_at and content. ``stored`` holds the valid
    rows to start from and is used by the first run only; later runs start from
    the rows that the last one published under ``out_root`` and skip the files it
    had. Rows, change log and list of files are published together, so a run that
    fails half-way changes nothing. A file that arrives late never undoes a later one.
    """
    last, run = current_run(spark, out_root), new_run(out_root)
    if last is None:
        survey = stored.withColumns({"received_at": F.lit(None).cast("timestamp"), "file_name": F.lit(None).cast("string")})
        new = sheets
    else:
        survey = spark.read.parquet(f"{last}/survey")
        done = spark.read.parquet(f"{last}/files")
        new = sheets.join(done, "file_name", "left_anti")
    submitted = import_sheets(spark, new, images, f"{run}/import", date_formats).where("is_valid")
    rows = updates.fill_lacking_columns(updates.latest_rows(submitted, survey), survey)
    write_parquet(rows.select(survey.columns), f"{run}/replacements")
    rows = spark.read.schema(survey.schema).parquet(f"{run}/replacements")
    ids = rows.select("sample_id", F.col("file_name").alias("_from")).distinct()
    replaced = survey.join(ids, "sample_id", "left_semi")
    changes = updates.compare_rows(replaced, rows).join(ids, "sample_id") \
        .select("sample_id", F.col("_from").alias("file_name"), "change", "rows_before", "rows_after", "changed_columns")
    files = new.select("file_name")
    run_together([
        lambda: write_parquet(survey.join(ids, "sample_id", "left_anti").unionByName(rows), f"{run}/survey"),
        lambda: write_parquet(changes, f"{run}/changes"),
        lambda: write_parquet(files if last is None else files.unionByName(done), f"{run}/files")])
    publish(spark, out_root, run)
    return spark.read.parquet(f"{run}/changes")


_COUNTS_SCHEMA = "sample_id string, asv_id string, abundance bigint"


def add_count_matrices(spark: SparkSession, stored: DataFrame, lines: DataFrame, out_root: str) -> DataFrame:
    """Adds submitted count matrices to the stored variant counts, each file once.

    ``stored`` holds the raw counts to start from and is used by the first run
    only; later runs start from the counts that the last one published under
    ``out_root``. The list of added files is published together with the
    counts, so a run that fails half-way adds nothing and can be repeated.
    """
    last = current_run(spark, out_root)
    if last is None:
        counts = clean_counts(stored)
    else:
        counts = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{last}/counts")
        added = spark.read.schema("file_name string").parquet(f"{last}/files")
        lines = lines.join(added, "file_name", "left_anti")
        if lines.isEmpty():
            return counts
    run = new_run(out_root)
    new = clean_counts(read_count_matrices(lines))
    write_parquet(counts.unionByName(new).groupBy("sample_id", "asv_id")
                  .agg(F.sum("abundance").alias("abundance")), f"{run}/counts")
    files = lines.select("file_name").distinct()
    write_parquet(files if last is None else files.unionByName(added), f"{run}/files")
    publish(spark, out_root, run)
    return spark.read.schema(_COUNTS_SCHEMA).parquet(f"{run}/counts")
