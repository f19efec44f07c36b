"""Ingestion quality gate: validate incoming files against the quality rules before any downstream processing.

Output layout under the warehouse root::

    raw-data/<entity>/<entity>_<stamp>.csv                      clean rows, ready to load
    quarantine-data/<entity>/quarantined_<entity>_<stamp>.csv   invalid rows and the rules they violated
    quarantine-data/<entity>/halted_<entity>_<stamp>.csv        all rows of a halted file
    processed-data/dq-reports/dq_report_<stamp>.json            one report per batch

Rejected rows and the flattened reports are also appended to the audit tables.

Each report is written last and includes a fingerprint of the batch's files and validation settings. A batch whose
fingerprint is unchanged is skipped. For any other batch that is not loaded yet, the previous output is first moved
to ``superseded/``, starting with the report, so a run interrupted at any point leaves the batch to be reprocessed.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import attrgetter, itemgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tillhouse.clock import now
from tillhouse.entities import ENTITY_BY_NAME, Entity
from tillhouse.functions.identifiers import audit_id
from tillhouse.functions.sql import case_when, literal, aliased_columns, is_in, struct
from tillhouse.operators import rules as rule_ops
from tillhouse.operators.findings import MarkedRows, is_large
from tillhouse.operators.joins import bitmap_anti_join
from tillhouse.plans.gate_reports import (
    VERDICT_SCHEMA,
    build_report,
    profile_feed_columns,
    report_name,
    row_rule_details,
    read_stored_profiles,
    read_stored_verdicts,
)
from tillhouse.plans.halts import raise_on_halt
from tillhouse.plans.journal import WAREHOUSE_LOAD, Journal
from tillhouse.session import run_concurrently
from tillhouse.settings.model import (
    DEFAULT_POLICY,
    Policy,
    Rule,
    Severity,
    filter_by_entity,
    read_rules,
)
from tillhouse.sources import reports
from tillhouse.sources.files import Location, scratch_scope
from tillhouse.sources.landing import (
    DeliverySource,
    FeedTables,
    File,
    LandingZone,
    group_entities_by_batch,
    get_complete_batches,
    file_stamp,
    file_stamp_for_batches,
    write_csv_files,
)
from tillhouse.sources.objects import QUARANTINE_BUCKET, RAW_BUCKET
from tillhouse.sources.tables import (
    Feeds,
    Source,
    read_feeds,
    create_small_df,
    union_all,
)
from tillhouse.sources.warehouse import Warehouse

SUPERSEDED_FOLDER = "superseded"

# Each of these audit tables has one partition per batch, labelled with the report ID.
_AUDIT_TABLES = ("rejected_rows", "validation_runs", "validation_violations")

# A file pending validation: (batch timestamp, entity name, batch fingerprint, file fingerprint).
type _DueFile = tuple[datetime, str, str, str]
_PENDING_FILE_SCHEMA = (
    "batch_ts timestamp_ntz, entity string, fingerprint string, file_fingerprint string"
)


@dataclass(frozen=True)
class QualityGate:
    """Validates incoming batches, publishing clean rows and quarantining invalid ones.

    With ``all_or_nothing``, the report is the only file written for a batch with any invalid row or halted file.

    Column profiling uses exact distinct counts, which makes it the gate's largest shuffle. A profile depends only
    on its file, so the new report for a superseded batch reuses the profiles of unchanged files.
    """

    rules: Sequence[Rule]
    warehouse: Warehouse
    policy: Policy = DEFAULT_POLICY
    all_or_nothing: bool = False
    with_profiles: bool = True

    def run(self, deliveries: DeliverySource, only_complete: bool = False) -> DataFrame:
        """Return each file's verdict with its batch's ``overall_status`` and ``action`` (new, superseded or skipped).

        An empty file passes but publishes nothing, so the load still treats its batch as incomplete.
        """
        spark = self.warehouse.spark
        files = deliveries.fingerprints()
        batches = (
            get_complete_batches(group_entities_by_batch(files))
            if only_complete
            else list(group_entities_by_batch(files))
        )
        fingerprints = {batch: self._fingerprint(batch, files) for batch in batches}
        stored_verdicts = read_stored_verdicts(self.warehouse.root, batches).collect()
        stored_fingerprints = {
            file.batch_ts: file.fingerprint for file in stored_verdicts
        }

        changed = [
            batch
            for batch in batches
            if fingerprints[batch] != stored_fingerprints.get(batch)
        ]
        unloaded = Journal(self.warehouse, WAREHOUSE_LOAD).untouched(changed)
        pending = {*unloaded, *(set(changed) - stored_fingerprints.keys())}
        expected = [
            (batch, e.name, fingerprints[batch], files[batch, e])
            for batch, e in files
            if batch in pending
        ]
        new_verdicts = self._judge(deliveries, expected, unloaded) if pending else []

        get_fields = itemgetter(*StructType.fromDDL(VERDICT_SCHEMA).names)
        verdicts = [
            (*get_fields(file), "skipped")
            for file in stored_verdicts
            if file.batch_ts not in pending
        ]
        verdicts += [
            (
                *get_fields(file),
                "superseded" if file.batch_ts in stored_fingerprints else "new",
            )
            for file in new_verdicts
        ]
        return create_small_df(spark, verdicts, f"{VERDICT_SCHEMA}, action string")

    def _fingerprint(self, batch: datetime, files: Mapping[File, str]) -> str:
        entities = (
            entity for entity in ENTITY_BY_NAME.values() if (batch, entity) in files
        )
        inputs = [
            (entity.name, files[batch, entity], filter_by_entity(self.rules, entity))
            for entity in entities
        ]
        settings = (
            self.all_or_nothing,
            float(self.policy.max_quarantine_pct),
            self.policy.halt_on_critical_file_rule,
        )
        return sha256(repr((inputs, settings)).encode()).hexdigest()

    def _set_aside(self, batches: Collection[datetime]) -> None:
        root = self.warehouse.root
        stamps = list(map(file_stamp, batches))
        outputs = {reports.GATE_REPORT_FOLDER: set(map(report_name, batches))}
        for entity in ENTITY_BY_NAME:
            clean_names = outputs[f"{RAW_BUCKET}/{entity}"] = {
                f"{entity}_{stamp}.csv" for stamp in stamps
            }
            outputs[f"{QUARANTINE_BUCKET}/{entity}"] = {
                f"{r}_{n}" for r in ("quarantined", "halted") for n in clean_names
            }
        outputs |= {
            f"audit/{table}": {f"part=dq-report-{stamp}" for stamp in stamps}
            for table in _AUDIT_TABLES
        }

        superseded_dir = root / SUPERSEDED_FOLDER / file_stamp(now())
        for folder, names in outputs.items():
            for name in names.intersection((root / folder).names()):
                (root / folder / name).move_to(superseded_dir / folder / name)

    def _judge(
        self,
        deliveries: DeliverySource,
        expected: Sequence[_DueFile],
        superseded: Collection[datetime],
    ) -> list[Row]:
        spark = self.warehouse.spark
        root = self.warehouse.root
        file_fingerprints = {
            (batch, entity): fingerprint for batch, entity, _, fingerprint in expected
        }
        with scratch_scope(spark):
            feeds = deliveries.extract({batch for batch, *_ in expected}).feeds
            profiles, *flagged = run_concurrently(
                spark,
                lambda: (
                    profile_feed_columns(
                        feeds, read_stored_profiles(root, file_fingerprints)
                    )
                    if self.with_profiles
                    else None
                ),
                *(partial(self._mark, entity, feeds) for entity in feeds),
            )
            files, details = run_concurrently(
                spark,
                partial(self._verdicts, flagged, expected),
                partial(row_rule_details, flagged),
            )
            documents = {
                f"{reports.GATE_REPORT_FOLDER}/{report_name(batch)}": build_report(
                    list(batch_files), details, profiles
                )
                for batch, batch_files in groupby(files, attrgetter("batch_ts"))
            }
            self._set_aside(superseded)
            routed = [
                rows.with_rows(_route_uploaded_rows(rows, files)) for rows in flagged
            ]
            self._store(
                routed,
                _filter_publishable_feeds(feeds, files),
                file_stamp_for_batches({file.batch_ts for file in files}),
                documents,
            )
        return files

    def _mark(self, entity: Entity, feeds: Feeds) -> MarkedRows:
        return rule_ops.apply_rules(entity, feeds, self.rules).stored_beside(
            feeds[entity]
        )

    def _verdicts(
        self, flagged: Iterable[MarkedRows], expected: Sequence[_DueFile]
    ) -> list[Row]:
        status_cases = [
            ("count(halt_cause) OVER (PARTITION BY batch_ts) > 0", "FAIL"),
            ("sum(quarantined_rows) OVER (PARTITION BY batch_ts) > 0", "WARN"),
        ]
        nonempty_verdicts_df = union_all(
            rule_ops.judge_files(rows, self.rules, self.policy) for rows in flagged
        )
        verdicts_df = (
            create_small_df(self.warehouse.spark, expected, _PENDING_FILE_SCHEMA)
            .join(nonempty_verdicts_df, ["batch_ts", "entity"], "left")
            .fillna({"pass_rate": 100})
            .fillna(0)
            .select(
                "*", *aliased_columns(overall_status=case_when(status_cases, "PASS"))
            )
            .select(
                "*",
                *aliased_columns(
                    uploaded=(
                        "overall_status = 'PASS'" if self.all_or_nothing else "true"
                    )
                ),
            )
        )
        return sorted(verdicts_df.collect(), key=attrgetter("batch_ts", "entity"))

    def _store(
        self,
        routed: Sequence[MarkedRows],
        passed: Feeds,
        stamp: str,
        documents: Mapping[str, str],
    ) -> None:
        spark = self.warehouse.spark
        runs_df = reports.extract_report_runs(
            create_small_df(
                spark, documents.items(), "object_path string, content string"
            )
        )
        id_columns = aliased_columns(
            validation_id=reports.VALIDATION_ID, part="report_id"
        )
        run_concurrently(
            spark,
            *(
                partial(self._publish_clean, rows, passed[rows.entity])
                for rows in routed
                if rows.entity in passed
            ),
            lambda: self.warehouse.audit("rejected_rows").append_parts(
                _build_quarantine_entries(routed, stamp)
            ),
            lambda: self.warehouse.audit("validation_runs").append_parts(
                runs_df.select("*", *id_columns)
            ),
            lambda: self.warehouse.audit("validation_violations").append_parts(
                reports.extract_run_violations(runs_df).select("*", *id_columns)
            ),
            *(partial(self._write_quarantine, rows, stamp) for rows in routed),
        )
        for path, document in documents.items():
            if not (self.warehouse.root / path).exists():
                (self.warehouse.root / path).publish_text(document)

    def _publish_clean(self, routed: MarkedRows, passed: DataFrame) -> None:
        """Publish the clean rows. Filtering a large feed directly preserves its order, which may avoid a shuffle."""
        clean_df, quarantined_df = (
            routed.rows.where(f"route = '{route}'")
            for route in ("clean", "quarantined")
        )
        ordered_df = (
            bitmap_anti_join(passed, quarantined_df, "batch_ts", "row_id")
            if is_large(passed)
            else None
        )
        landing_zone = LandingZone(self.warehouse.root / RAW_BUCKET)
        landing_zone.publish(
            routed.entity, clean_df if ordered_df is None else ordered_df
        )

    def _write_quarantine(self, routed: MarkedRows, stamp: str) -> None:
        entity = routed.entity
        rejected_df = routed.rows.where("route != 'clean'")
        file_column = aliased_columns(
            file=f"route || '_{entity.name}_' || {stamp} || '.csv'"
        )
        columns = (
            "row_id",
            *entity.fields,
            "halt_reasons",
            "quarantine_reasons",
            "warnings",
        )
        write_csv_files(
            rejected_df.select(*columns, *file_column),
            self.warehouse.root / QUARANTINE_BUCKET / entity.name,
        )


def _filter_publishable_feeds(feeds: Feeds, verdicts: Sequence[Row]) -> Feeds:
    """Return all rows from files that have at least one clean row to publish."""
    files = [file for file in verdicts if file.uploaded and file.clean_rows]
    batches_by_entity = {
        entity: [file.batch_ts for file in files if file.entity == entity.name]
        for entity in feeds
    }
    return {
        entity: feeds[entity].where(is_in("batch_ts", batches))
        for entity, batches in batches_by_entity.items()
        if batches
    }


def _route_uploaded_rows(flagged: MarkedRows, verdicts: Sequence[Row]) -> DataFrame:
    """Filter to the batches marked ``uploaded`` and assign each row a route."""
    files = [
        file
        for file in verdicts
        if file.entity == flagged.entity.name and file.uploaded
    ]
    uploaded = flagged.where(is_in("batch_ts", (file.batch_ts for file in files)))
    return rule_ops.route_rows(
        uploaded,
        is_in("batch_ts", (file.batch_ts for file in files if file.halt_cause)),
    )


def _build_quarantine_entries(routed: Iterable[MarkedRows], stamp: str) -> DataFrame:
    """Build unreviewed ``rejected_rows`` audit entries from the quarantined and halted rows."""

    def build_entity_entries(flagged: MarkedRows) -> DataFrame:
        severities = (Severity.CRITICAL, Severity.HIGH)
        record_sql = struct(**{field: field for field in flagged.entity.fields})
        halt_reason_sql = (
            "if(route = 'halted', array('Its whole file was halted.'), array())"
        )
        columns = aliased_columns(
            entity=literal(flagged.entity.name),
            source_data=f"to_json({record_sql}, map('ignoreNullFields', 'false'))",
            violated_rules=flagged.labels(*severities),
            rejection_reasons=f"{flagged.labels(*severities, label=attrgetter('description'))} || {halt_reason_sql}",
        )
        return flagged.rows.where("route != 'clean'").select(
            "batch_ts", "row_id", *columns
        )

    return union_all(map(build_entity_entries, routed)).select(
        "*",
        *aliased_columns(
            report_id=f"'dq-report-' || {stamp}",
            part="report_id",
            rejection_id=audit_id("report_id", "entity", "row_id", "source_data"),
            stage="'quarantine'",
            rejected_at="batch_ts",
            reviewed="false",
        ),
    )


def ingestion_quality_gate(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    fail_on_halt: bool = False,
) -> DataFrame:
    """Publish clean rows, quarantine invalid rows, halt failing files and write a report for each batch.

    Returns one row per file. With ``fail_on_halt``, a halted file raises ``BatchHalted`` after all output is written.
    """
    verdicts_df = QualityGate(read_rules(spark, source), Warehouse(spark, out_dir)).run(
        FeedTables(spark, read_feeds(spark, source))
    )
    if fail_on_halt:
        raise_on_halt(verdicts_df)
    count_columns = ("total_rows", "clean_rows", "quarantined_rows", "warning_rows")
    return verdicts_df.select(
        "batch_ts",
        "entity",
        *count_columns,
        "pass_rate",
        "halt_cause",
        "overall_status",
    )


def ingestion_gate_all_or_nothing(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Run the gate in strict mode: publish a batch only if it has no invalid rows or halted files."""
    gate = QualityGate(
        read_rules(spark, source), Warehouse(spark, out_dir), all_or_nothing=True
    )
    verdicts_df = gate.run(FeedTables(spark, read_feeds(spark, source)))
    return verdicts_df.groupBy("batch_ts").agg(
        *aliased_columns(
            total_rows="sum(total_rows)",
            failing_rows="sum(failing_rows)",
            failed_entities="array_join(sort_array(collect_list(entity) FILTER (WHERE quarantined_rows > 0)), ',')",
            uploaded="every(uploaded)",
            published_rows="sum(if(uploaded, total_rows, 0))",
        )
    )
