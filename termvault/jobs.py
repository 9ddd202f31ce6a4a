"""Ready-to-run jobs over a folder of tables, one per report or pipeline step.

Each job takes a ``SparkSession`` and the folder holding the landing tables (``release_files``,
``workbook_sheets``, ``sheet_rows``), a serving-store export (``stored_terms``,
``stored_medicamento``, ``stored_opme``) and request tables (``code_lookups``,
``term_deletions``), each as ``<name>.parquet``. Release-scoped jobs take the release label as
a keyword argument. Jobs that write work in a fresh folder below the session's shared
checkpoint folder: staging there is new, and for jobs that change the store, it starts as a copy
of the export, so the export itself is never modified.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termvault.operators import answers
from termvault.operators import assemble as asm
from termvault.operators import constraints as con
from termvault.operators import histories
from termvault.operators import merge as mrg
from termvault.operators import normalize as nrm
from termvault.operators import sheets as sh
from termvault.operators import terms as tq
from termvault.plans import maintenance, release
from termvault.plans.quarantine import quarantine_release_load as load_with_quarantine
from termvault.session import materialize, scratch_folder
from termvault.sources import landing as land
from termvault.sources.jdbc import relational_merge
from termvault.sources.staging import Staging
from termvault.sources.store import ServingStore
from termvault.sources.tables import Landing, StoreTables, read_table
from termvault.sources.workbooks import decode_workbooks
from termvault.spec import CORE, target
from termvault.streaming.lookups import lookup_outcome_monitor as count_lookup_outcomes

# Release labels and days the jobs use unless told otherwise.
LOADABLE_RELEASE = "202510"
NEW_RELEASE = "202601"
CHECKED_RELEASE = "202607"
DIFF_FROM, DIFF_TO = "202507", "202510"
REPORT_DAY = dt.date(2026, 1, 1)


@dataclass(frozen=True)
class Workspace:
    """Fresh staging and a store seeded from the folder's export."""

    staging: Staging
    store: ServingStore

    @classmethod
    def create(cls, spark: SparkSession, folder: str, name: str) -> Workspace:
        root = scratch_folder(spark, name)
        store = ServingStore(spark, f"{root}/store").seed(StoreTables.read(spark, folder))
        return cls(Staging(spark, f"{root}/staging"), store)


def _staging(spark, folder_name):
    """A new staging area for a job that doesn't change the store."""
    return Staging(spark, f"{scratch_folder(spark, folder_name)}/staging")


def _landing(spark, folder):
    return Landing.read(spark, folder)


def _layout(spark, folder, versao=None):
    return sh.SheetLayout(_landing(spark, folder), versao)


def _staged(spark, folder, versao):
    """All targets of one release, computed from the grid once."""
    layout = _layout(spark, folder, versao)
    return asm.staged_release(layout, materialize(asm.wide_rows(layout)))


def _store(spark, folder):
    return StoreTables.read(spark, folder)


# Decoding, discovery and routing of landed workbooks.

def workbook_text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the landed workbooks to rows of text, and record which can't be read."""
    decoded = decode_workbooks(read_table(spark, folder, "workbook_files"))
    decoded.unreadable.write.parquet(f"{scratch_folder(spark, 'workbooks')}/unreadable")
    return decoded.grid


def release_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    return land.release_file_scan(_landing(spark, folder).release_files)


def data_sheet_catalog(spark: SparkSession, folder: str) -> DataFrame:
    lnd = _landing(spark, folder)
    return land.data_sheet_catalog(lnd.release_files, lnd.workbook_sheets)


def source_routing(spark: SparkSession, folder: str) -> DataFrame:
    lnd = _landing(spark, folder)
    return land.source_routing(lnd.release_files, lnd.workbook_sheets)


def source_order(spark: SparkSession, folder: str) -> DataFrame:
    lnd = _landing(spark, folder)
    return land.source_order(lnd.release_files, lnd.workbook_sheets)


def extension_fanout(spark: SparkSession, folder: str) -> DataFrame:
    lnd = _landing(spark, folder)
    return land.extension_fanout(lnd.release_files, lnd.workbook_sheets)


def release_inventory(spark: SparkSession, folder: str) -> DataFrame:
    lnd = _landing(spark, folder)
    return land.release_inventory(lnd.release_files, lnd.workbook_sheets)


# Sheets: headers, labels and typed rows of every routed sheet of every release.

def header_locate(spark: SparkSession, folder: str) -> DataFrame:
    return sh.header_locate(_layout(spark, folder))


def header_apply(spark: SparkSession, folder: str) -> DataFrame:
    return sh.header_apply(_layout(spark, folder))


def drop_blank_keys(spark: SparkSession, folder: str) -> DataFrame:
    return sh.drop_blank_keys(_layout(spark, folder))


def map_labels(spark: SparkSession, folder: str) -> DataFrame:
    return sh.map_labels(_layout(spark, folder))


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    return sh.require_columns(_layout(spark, folder))


def sheet_label_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sh.sheet_label_profile(_layout(spark, folder))


def fill_optional(spark: SparkSession, folder: str) -> DataFrame:
    return nrm.fill_optional(_layout(spark, folder))


def normalize_core(spark: SparkSession, folder: str) -> DataFrame:
    return nrm.normalize_core(_layout(spark, folder))


def normalize_medicamento(spark: SparkSession, folder: str) -> DataFrame:
    return nrm.normalize_medicamento(_layout(spark, folder))


def normalize_opme(spark: SparkSession, folder: str) -> DataFrame:
    return nrm.normalize_opme(_layout(spark, folder))


def lenient_date(spark: SparkSession, folder: str) -> DataFrame:
    return nrm.lenient_date_cells(_layout(spark, folder))


def unparsed_date_cells(spark: SparkSession, folder: str) -> DataFrame:
    return nrm.unparsed_date_cells(_layout(spark, folder))


def extra_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return nrm.extra_attributes(_layout(spark, folder))


def union_parts(spark: SparkSession, folder: str) -> DataFrame:
    return nrm.union_parts(_layout(spark, folder))


def canonical_text(spark: SparkSession, folder: str) -> DataFrame:
    return nrm.canonical_rows(_layout(spark, folder))


def content_hash(spark: SparkSession, folder: str) -> DataFrame:
    return nrm.hash_rows(_layout(spark, folder))


# Staged rows of one release, computed without writing.

def assemble_core(spark: SparkSession, folder: str, versao: str = NEW_RELEASE) -> DataFrame:
    return asm.assemble_core(_layout(spark, folder, versao))


def assemble_medicamento(spark: SparkSession, folder: str, versao: str = NEW_RELEASE) -> DataFrame:
    return asm.assemble_medicamento(_layout(spark, folder, versao))


def assemble_opme(spark: SparkSession, folder: str, versao: str = NEW_RELEASE) -> DataFrame:
    return asm.assemble_opme(_layout(spark, folder, versao))


def untrimmed_codes(spark: SparkSession, folder: str, versao: str = CHECKED_RELEASE) -> DataFrame:
    return asm.untrimmed_codes(_staged(spark, folder, versao).termo)


def check_not_null(spark: SparkSession, folder: str, versao: str = CHECKED_RELEASE) -> DataFrame:
    return con.check_not_null(_staged(spark, folder, versao))


def check_primary_key(spark: SparkSession, folder: str, versao: str = CHECKED_RELEASE) -> DataFrame:
    return con.check_primary_key(_staged(spark, folder, versao))


def check_foreign_key(spark: SparkSession, folder: str, versao: str = LOADABLE_RELEASE) -> DataFrame:
    staged = _staged(spark, folder, versao)
    return con.check_foreign_key(staged, _store(spark, folder).termo, [versao])


def upsert_counts(spark: SparkSession, folder: str, versao: str = LOADABLE_RELEASE) -> DataFrame:
    staged = _staged(spark, folder, versao)
    return mrg.upsert_counts(staged, _store(spark, folder), [versao])


def load_report(spark: SparkSession, folder: str, versao: str = LOADABLE_RELEASE) -> DataFrame:
    return mrg.load_report(upsert_counts(spark, folder, versao))


def reload_retained_keys(spark: SparkSession, folder: str, versao: str = LOADABLE_RELEASE) -> DataFrame:
    staged = _staged(spark, folder, versao)
    return tq.reload_retained_keys(staged, _store(spark, folder), versao)


# Staging datasets.

def staging_core_sink(spark: SparkSession, folder: str, versao: str = NEW_RELEASE) -> DataFrame:
    staging = _staging(spark, "staging-core")
    staging.write_core(asm.assemble_core(_layout(spark, folder, versao)))
    return staging.read(CORE, [versao])


def staging_extension_sink(
    spark: SparkSession, folder: str, versao: str = NEW_RELEASE, extension: str = "opme"
) -> DataFrame:
    spec = target(extension)
    staging = _staging(spark, "staging-extension")
    rows = asm.assemble_target(_layout(spark, folder, versao), spec)
    staging.write_extension(spec, rows, [versao])
    return staging.read(spec, [versao]).select(
        F.lit(spec.name).alias("extension"), "versao", "tabela", "codigo", "row_hash"
    )


def staging_scan(spark: SparkSession, folder: str, versao: str = NEW_RELEASE) -> DataFrame:
    staging = _staging(spark, "staging-scan")
    release.extract_release(spark, _landing(spark, folder), staging, versao)
    return staging.scan(versao)


def extract_release(spark: SparkSession, folder: str, versao: str = LOADABLE_RELEASE) -> DataFrame:
    staging = _staging(spark, "extract")
    return release.extract_release(spark, _landing(spark, folder), staging, versao).select(
        "target", "versao", "tabela", "rows"
    )


def validate_staged_release(spark: SparkSession, folder: str, versao: str = CHECKED_RELEASE) -> DataFrame:
    staging = _staging(spark, "validate")
    release.extract_release(spark, _landing(spark, folder), staging, versao)
    return con.validate_staged(staging.release([versao]), _store(spark, folder).termo, [versao])


# Loading into the serving store.

def hash_upsert(spark: SparkSession, folder: str, versao: str = LOADABLE_RELEASE) -> DataFrame:
    ws = Workspace.create(spark, folder, "hash-upsert")
    source = asm.assemble_core(_layout(spark, folder, versao))
    return release.merge_into_store(spark, ws.store, CORE, source, [versao])


def load_release(spark: SparkSession, folder: str, versao: str = NEW_RELEASE) -> DataFrame:
    ws = Workspace.create(spark, folder, "load")
    release.extract_release(spark, _landing(spark, folder), ws.staging, versao)
    return release.load_release(spark, ws.staging, ws.store, versao)


def run_release(spark: SparkSession, folder: str, versao: str = LOADABLE_RELEASE) -> DataFrame:
    ws = Workspace.create(spark, folder, "run")
    return release.run_release(spark, _landing(spark, folder), ws.staging, ws.store, versao)


def backfill_releases(
    spark: SparkSession, folder: str, versoes: Sequence[str] | None = None
) -> DataFrame:
    """Load the given releases, or all that can be loaded, in one job."""
    ws = Workspace.create(spark, folder, "backfill")
    return release.backfill_releases(spark, _landing(spark, folder), ws.staging, ws.store, versoes)


def quarantine_release_load(
    spark: SparkSession, folder: str, versao: str = CHECKED_RELEASE
) -> DataFrame:
    """Load the sound rows of a release and set those aside that break a constraint."""
    store = Workspace.create(spark, folder, "quarantine-load").store
    return load_with_quarantine(spark, _landing(spark, folder), store, versao, f"{store.root}-quarantine")


def lookup_outcome_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the lookup requests as a stream and count their outcomes by table and day."""
    path = f"{folder}/code_lookups.parquet"
    schema = spark.read.parquet(path).schema
    lookups = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet").parquet(f"{path}*")
    work = scratch_folder(spark, "lookup-outcomes")
    return count_lookup_outcomes(spark, lookups, _store(spark, folder).termo, work)


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace.create(spark, folder, "cascade-delete")
    return maintenance.cascade_delete(spark, ws.store, read_table(spark, folder, "term_deletions"))


def relational_sink(
    spark: SparkSession,
    folder: str,
    versao: str = LOADABLE_RELEASE,
    target_name: str = "termo",
    url: str | None = None,
) -> DataFrame:
    """Merge one target into a database table given by ``url`` (or the session setting
    ``spark.termvault.jdbc.url``). Without one, returns the counts the merge would apply
    against the store export, writing nothing."""
    spec = target(target_name)
    source = _staged(spark, folder, versao).get(spec.name)
    url = url or spark.conf.get("spark.termvault.jdbc.url", None)
    if url is None:
        counts = mrg.merge_counts(
            mrg.merge_by_hash(source, _store(spark, folder).get(spec.name), spec, [versao]), spec
        )
        return mrg.load_report(counts).where(F.col("target") == spec.name)
    return relational_merge(spark, source, spec, url, table=f"tuss_{spec.name}")


# Queries over the serving store.

def active_terms(spark: SparkSession, folder: str, versao: str | None = None) -> DataFrame:
    return tq.active_terms(_store(spark, folder).termo, versao)


def term_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return tq.term_lookup(read_table(spark, folder, "code_lookups"), _store(spark, folder).termo)


def core_join_medicamento(spark: SparkSession, folder: str) -> DataFrame:
    st = _store(spark, folder)
    return tq.core_join_medicamento(st.termo, st.medicamento)


def core_join_opme(spark: SparkSession, folder: str) -> DataFrame:
    st = _store(spark, folder)
    return tq.core_join_opme(st.termo, st.opme)


def terms_per_table(spark: SparkSession, folder: str) -> DataFrame:
    return tq.terms_per_table(_store(spark, folder).termo)


def terms_per_release_table(spark: SparkSession, folder: str) -> DataFrame:
    return tq.terms_per_release_table(_store(spark, folder).termo)


def end_date_share(spark: SparkSession, folder: str) -> DataFrame:
    return tq.end_date_share(_store(spark, folder).termo)


def latest_release_terms(spark: SparkSession, folder: str) -> DataFrame:
    return tq.latest_release_terms(_store(spark, folder).termo)


def terms_valid_on_date(
    spark: SparkSession, folder: str, day: dt.date = REPORT_DAY, versao: str | None = None
) -> DataFrame:
    return tq.terms_valid_on_date(_store(spark, folder).termo, day, versao)


def current_valid_terms(spark: SparkSession, folder: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return tq.current_valid_terms(_store(spark, folder).termo, day)


def discontinued_codes(spark: SparkSession, folder: str) -> DataFrame:
    return tq.discontinued_codes(_store(spark, folder).termo)


def release_diff(spark: SparkSession, folder: str, a: str = DIFF_FROM, b: str = DIFF_TO) -> DataFrame:
    return tq.release_diff(_store(spark, folder).termo, a, b)


def release_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tq.release_change_summary(_store(spark, folder).termo)


def term_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return tq.term_version_history(_store(spark, folder).termo)


def lookup_validity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return tq.lookup_validity_audit(read_table(spark, folder, "code_lookups"), _store(spark, folder).termo)


def lookup_as_published(spark: SparkSession, folder: str) -> DataFrame:
    """Judge each lookup by the release that was in force on its day."""
    return answers.lookup_as_published(read_table(spark, folder, "code_lookups"), _store(spark, folder).termo)


def lookup_answer_changes(spark: SparkSession, folder: str, versao: str = NEW_RELEASE) -> DataFrame:
    """Past lookups that loading a release would answer differently; nothing is loaded."""
    terms = _store(spark, folder).termo
    staged = release.loadable_rows(_landing(spark, folder), terms, versao)
    return answers.lookup_answer_changes(read_table(spark, folder, "code_lookups"), terms, staged.termo, versao)


def code_validity_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """When each stored code was valid by every stored release and every landed one that can be loaded."""
    terms = _store(spark, folder).termo
    labels = release.loadable_releases(spark, _landing(spark, folder), terms)
    landed = _staged(spark, folder, labels).termo if labels else terms.limit(0)
    return histories.code_validity_timeline(terms, landed)


def term_documents(spark: SparkSession, folder: str) -> DataFrame:
    return histories.term_documents(_store(spark, folder))


def attribute_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return histories.attribute_change_log(_store(spark, folder))


def discontinued_code_successors(spark: SparkSession, folder: str) -> DataFrame:
    return histories.discontinued_code_successors(_store(spark, folder).termo)


def lookup_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    return tq.lookup_near_misses(read_table(spark, folder, "code_lookups"), _store(spark, folder).termo)


def requested_codes_top(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return tq.requested_codes_top(read_table(spark, folder, "code_lookups"), k)


def stored_hash_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return tq.stored_hash_mismatch(_store(spark, folder))


def store_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return con.store_integrity_audit(_store(spark, folder))

