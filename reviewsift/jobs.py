"""Ready-to-run jobs over a folder of the service's stored tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; nothing is
collected.  ``tables_dir`` holds ``feed_lines``, ``review_history``, ``runs``,
``lexicon_lines`` and ``record_contracts`` as Parquet.  Jobs that write
outputs put them under a fresh folder of the shared checkpoint root (see
``reviewsift.session.shared_dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsift.functions import text as X
from reviewsift.functions import timefn as TF
from reviewsift.functions.contract import ObjectRule
from reviewsift.operators import approx as A
from reviewsift.operators import lexicon_tools as LT
from reviewsift.operators import moderation as M
from reviewsift.operators import quality as Q
from reviewsift.operators import routing as R
from reviewsift.operators import summary as S
from reviewsift.operators import validation as V
from reviewsift.operators import versions as VS
from reviewsift.session import apply_required_conf
from reviewsift.sources import contracts as C
from reviewsift.sources import feed as FD
from reviewsift.sources import history as H
from reviewsift.sources import lexicon as L
from reviewsift.sources.tables import read_table

# The start of the latest run in the stored tables: the fixed "now" jobs use
# unless given another.
DEFAULT_AS_OF = "2024-10-04T03:14:46Z"
REVIEW_CONTRACT_ID = 1
SUMMARY_CONTRACT_ID = 2
RATING_OPTIONAL_CONTRACT_ID = 3
SHORT_TEXT_CONTRACT_ID = 4


class ReviewTables:
    """The stored tables of one deployment, read with their declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        apply_required_conf(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.read("feed_lines")

    @cached_property
    def review_history(self) -> DataFrame:
        return self.read("review_history")

    @property
    def runs(self) -> DataFrame:
        return self.read("runs")

    @property
    def record_contracts(self) -> DataFrame:
        return self.read("record_contracts")

    @cached_property
    def lexicon(self) -> DataFrame:
        return L.load_lexicon(self.read("lexicon_lines"))

    def contract(self, contract_id: int = REVIEW_CONTRACT_ID) -> ObjectRule:
        return C.load_contract(self.record_contracts, contract_id)

    def entries(self, up_to_run: int | None = None) -> list[str]:
        return L.lexicon_entries(self.lexicon, up_to_run)

    def loaded_feed(self, contract_id: int = REVIEW_CONTRACT_ID) -> DataFrame:
        return V.load_reviews(self.feed_lines, self.contract(contract_id))

    def stored_rows(self) -> DataFrame:
        """Stored history plus this feed's valid reviews: the rows every later step reads."""
        history = H.typed_history(self.review_history).select(*H.HISTORY_COLUMNS)
        return history.unionByName(self.loaded_feed().select(*H.HISTORY_COLUMNS))

    def current_detail(self, as_of=DEFAULT_AS_OF) -> DataFrame:
        return M.current_reviews_detail(self.stored_rows(), self.entries(), as_of)

    def current_versions(self, as_of=DEFAULT_AS_OF) -> DataFrame:
        """Current reviews with ages only, for reports that never look at the text."""
        return M.with_time_measures(VS.keep_latest_version(self.stored_rows()), as_of)


# --- sources --------------------------------------------------------------


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.scan_lines(ReviewTables(spark, tables_dir).read("feed_lines"))


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ReviewTables(spark, tables_dir).loaded_feed()


def load_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ReviewTables(spark, tables_dir).lexicon


def append_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the earlier runs' reviews, append this feed's valid ones, read the union back."""
    from reviewsift.session import shared_dir

    t = ReviewTables(spark, tables_dir)
    store = H.HistoryStore(spark, shared_dir(spark, "history") + "/reviews")
    store.append(H.typed_history(t.review_history))
    return H.append_history(store, t.loaded_feed())


def contract_document_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.contract_document_check(ReviewTables(spark, tables_dir).record_contracts)


# --- validation -------------------------------------------------------------


def check_json_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.json_object_check(ReviewTables(spark, tables_dir).feed_lines)


def _rule_job(kind: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = ReviewTables(spark, tables_dir)
        return V.rule_check(t.feed_lines, t.contract(), kind)

    job.__name__ = f"check_{kind}"
    job.__doc__ = f"``line_id, ok`` for the {kind.replace('_', ' ')} rule of the review contract."
    return job


check_required = _rule_job("required")
check_no_extra_keys = _rule_job("no_extra_keys")
check_types = _rule_job("types")
check_ranges = _rule_job("ranges")
check_min_length = _rule_job("min_length")
check_timestamp = _rule_job("timestamp")


def split_by_contract(spark: SparkSession, tables_dir: str, contract_id: int = REVIEW_CONTRACT_ID) -> DataFrame:
    t = ReviewTables(spark, tables_dir)
    return V.split_by_contract(t.feed_lines, t.contract(contract_id))


def line_rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rejected lines with their text; return their positions and reasons read back."""
    from reviewsift.session import shared_dir

    t = ReviewTables(spark, tables_dir)
    rejected = V.line_rejection_reasons(t.feed_lines, t.contract())
    quarantine = shared_dir(spark, "quarantine") + "/lines"
    rejected.write.parquet(quarantine)
    return spark.read.schema(rejected.schema).parquet(quarantine).drop("value")


def rejected_line_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand every rejected line back for repair, in folders by run and reason; returns what was written."""
    from reviewsift.plans.quarantine import hand_over_rejected
    from reviewsift.session import shared_dir

    t = ReviewTables(spark, tables_dir)
    return hand_over_rejected(V.line_rejection_reasons(t.feed_lines, t.contract()), shared_dir(spark, "hand-over") + "/rejected")


def quarantine_reprocess(spark: SparkSession, tables_dir: str, contract_id: int = RATING_OPTIONAL_CONTRACT_ID) -> DataFrame:
    """Readmit rejected lines that another contract accepts; returns them and whether they are current."""
    from reviewsift.plans.quarantine import Quarantine, readmitted_reviews
    from reviewsift.plans.review_run import checked_feed, stage
    from reviewsift.session import shared_dir

    t = ReviewTables(spark, tables_dir)
    rule, looser = t.contract(), t.contract(contract_id)
    root = shared_dir(spark, "quarantine")
    checked = stage(checked_feed(t.feed_lines, rule), f"{root}/checked")
    store, quarantine = H.HistoryStore(spark, f"{root}/history"), Quarantine(spark, f"{root}/quarantine")
    store.append(H.typed_history(t.review_history))
    store.append(checked.where("valid"))
    quarantine.add(checked.where("not valid"))
    readmitted = quarantine.readmit(looser, store)
    return readmitted_reviews(store.read(), readmitted)


def rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ReviewTables(spark, tables_dir)
    return V.rejection_reason_counts(t.feed_lines, t.contract())


def validation_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ReviewTables(spark, tables_dir)
    return V.validation_rate_by_file(t.feed_lines, t.contract())


def feed_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.feed_duplicate_lines(ReviewTables(spark, tables_dir).read("feed_lines"))


def replayed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ReviewTables(spark, tables_dir)
    cols = ["file_name", "line_no", "run_id", "line_id"]
    positions = t.read("review_history").select(*cols).unionByName(t.read("feed_lines").select(*cols))
    return Q.replayed_lines(positions)


# --- versions ---------------------------------------------------------------


def drop_duplicate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VS.drop_duplicate_versions(ReviewTables(spark, tables_dir).stored_rows())


def keep_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = VS.keep_latest_version(ReviewTables(spark, tables_dir).stored_rows())
    return latest.select(*VS.KEY, "line_id", "text", "rating", "published_at")


def late_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VS.late_versions(ReviewTables(spark, tables_dir).stored_rows())


def version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VS.version_conflicts(ReviewTables(spark, tables_dir).stored_rows())


def review_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VS.review_version_counts(ReviewTables(spark, tables_dir).stored_rows())


def feed_line_outcomes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What became of every feed line, judged over everything stored."""
    from reviewsift.operators.outcomes import feed_line_outcomes as outcomes
    from reviewsift.plans.review_run import checked_feed

    t = ReviewTables(spark, tables_dir)
    return outcomes(checked_feed(t.feed_lines, t.contract()), H.typed_history(t.review_history), t.entries(), as_of)


def contract_change_impact(spark: SparkSession, tables_dir: str, contract_id: int = SHORT_TEXT_CONTRACT_ID) -> DataFrame:
    """Current reviews that would vanish, appear or fall back to another version under another contract."""
    from reviewsift.functions.contract import MORE_KEYWORDS
    from reviewsift.operators.contract_impact import contract_change_impact as impact
    from reviewsift.operators.contract_impact import lines_under_both

    t = ReviewTables(spark, tables_dir)
    proposed = C.load_contract(t.record_contracts, contract_id, MORE_KEYWORDS)
    return impact(lines_under_both(t.feed_lines, t.contract(), proposed), H.typed_history(t.review_history))


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's lines by what became of them: rejected, new review, newer version, repeat or late version."""
    from reviewsift.operators.ledger import run_ledger as ledger
    from reviewsift.plans.review_run import checked_feed

    t = ReviewTables(spark, tables_dir)
    return ledger(t.runs, checked_feed(t.feed_lines, t.contract()), H.typed_history(t.review_history))


def feed_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and value types that the feed's objects use, run by run."""
    from reviewsift.operators.profile import feed_field_profile as profile

    return profile(ReviewTables(spark, tables_dir).feed_lines)


# --- per stored row measures --------------------------------------------------


def _masked_rows(t: ReviewTables) -> DataFrame:
    return M.mask_words(t.stored_rows(), t.entries())


def mask_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _masked_rows(ReviewTables(spark, tables_dir)).select("line_id", "text")


def mask_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    masked = _masked_rows(ReviewTables(spark, tables_dir))
    return masked.select("line_id", X.mask_count(F.col("text")).alias("swear_word_count"))


def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    masked = _masked_rows(ReviewTables(spark, tables_dir))
    return masked.select("line_id", X.token_count(F.col("text")).alias("tokens"))


def mask_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    measured = M.with_text_measures(_masked_rows(ReviewTables(spark, tables_dir)))
    return measured.select("line_id", "swear_word_ratio")


def review_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    masked = _masked_rows(ReviewTables(spark, tables_dir))
    return masked.select("line_id", X.review_length(F.col("text")).alias("review_length"))


def flag_outdated(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    rows = ReviewTables(spark, tables_dir).stored_rows()
    return rows.select("line_id", TF.is_outdated(F.col("published_ts"), as_of).alias("is_outdated"))


def review_age(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    rows = ReviewTables(spark, tables_dir).stored_rows()
    return rows.select("line_id", TF.review_age(F.col("published_ts"), as_of).alias("review_age"))


# --- current reviews and routing --------------------------------------------


def current_reviews(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ReviewTables(spark, tables_dir).current_detail(as_of).select(*M.CURRENT_COLUMNS)


def filter_processed(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.filter_processed(ReviewTables(spark, tables_dir).current_detail(as_of))


def filter_discarded(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.filter_discarded(ReviewTables(spark, tables_dir).current_detail(as_of))


def filter_processed_exclusive(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.filter_processed(ReviewTables(spark, tables_dir).current_detail(as_of), exclusive=True)


def routing_case_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.routing_case_counts(ReviewTables(spark, tables_dir).current_detail(as_of))


def future_dated_reviews(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.future_dated_reviews(ReviewTables(spark, tables_dir).current_versions(as_of), as_of)


def moderation_audit_sample(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, seed: int = 7) -> DataFrame:
    discarded = R.filter_discarded(ReviewTables(spark, tables_dir).current_detail(as_of))
    return R.audit_sample(discarded, seed)


# --- summaries ----------------------------------------------------------------


def restaurant_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return S.restaurant_summary(ReviewTables(spark, tables_dir).current_detail(as_of))


def agg_review_count(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    current = ReviewTables(spark, tables_dir).current_versions(as_of)
    return current.groupBy("restaurant_id").agg(F.count("review_id").alias("review_count"))


def agg_average_rating(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    current = ReviewTables(spark, tables_dir).current_versions(as_of)
    return current.groupBy("restaurant_id").agg(S.round_half_up_2(F.avg("rating")).alias("average_rating"))


def agg_average_length(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return restaurant_summary(spark, tables_dir, as_of).select("restaurant_id", "average_review_length")


def agg_review_age(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return S.review_ages(ReviewTables(spark, tables_dir).current_versions(as_of))


def processed_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    current = ReviewTables(spark, tables_dir).current_detail(as_of)
    return S.restaurant_summary(current.where(R.processed_condition()))


def venue_rating_trend(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly count and mean rating of each venue's current reviews, by publication month."""
    return S.venue_rating_trend(ReviewTables(spark, tables_dir).current_versions(as_of))


def check_summary_contract(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ReviewTables(spark, tables_dir)
    summary = S.restaurant_summary(t.current_detail(as_of))
    return S.check_summary_contract(summary, t.contract(SUMMARY_CONTRACT_ID))


def summary_contract_failures(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per venue, the fields and rules of the summary contract that its summary breaks."""
    t = ReviewTables(spark, tables_dir)
    return S.contract_failures(S.restaurant_summary(t.current_detail(as_of)), t.contract(SUMMARY_CONTRACT_ID))


def approx_distinct_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_reviews(ReviewTables(spark, tables_dir).stored_rows())


def approx_rating_quantiles(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.approx_rating_quantiles(ReviewTables(spark, tables_dir).current_versions(as_of))


def approx_review_age_quantiles(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.approx_review_age_quantiles(ReviewTables(spark, tables_dir).current_versions(as_of))


def approx_top_masked_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ReviewTables(spark, tables_dir)
    latest = VS.keep_latest_version(t.stored_rows())
    return A.approx_top_words(LT.matched_words(latest, t.entries()))


# --- lexicon tuning -----------------------------------------------------------


def lexicon_dead_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LT.lexicon_dead_entries(ReviewTables(spark, tables_dir).lexicon)


def lexicon_entry_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ReviewTables(spark, tables_dir)
    rows = t.lexicon.select("entry_id", "word").orderBy("entry_id").collect()
    latest = VS.keep_latest_version(t.stored_rows())
    return LT.lexicon_entry_hits(latest, t.lexicon, [(r.entry_id, r.word) for r in rows])


def discard_explanations(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Why every discarded review was set aside, with its masked words."""
    t = ReviewTables(spark, tables_dir)
    rows = t.lexicon.select("entry_id", "word").orderBy("entry_id").collect()
    return LT.discard_explanations(VS.keep_latest_version(t.stored_rows()), [(r.entry_id, r.word) for r in rows], as_of)


def venue_review_bursts(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Each venue's busiest days and their ratings, against all its reviews."""
    from reviewsift.operators.bursts import venue_review_bursts as bursts

    return bursts(VS.keep_latest_version(ReviewTables(spark, tables_dir).stored_rows()), days)


def lexicon_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of current reviews that one changed character keeps off the word list."""
    t = ReviewTables(spark, tables_dir)
    return LT.lexicon_near_misses(M.mask_words(VS.keep_latest_version(t.stored_rows()), t.entries()), t.lexicon)


def append_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each run's words after those of earlier runs; returns the list in force at every run."""
    from reviewsift.session import shared_dir

    t = ReviewTables(spark, tables_dir)
    store = L.LexiconStore(spark, shared_dir(spark, "lexicon") + "/words")
    runs = _runs_in_order(t)
    for run_id in sorted({run_id for run_id, _ in L.lexicon_versions(t.lexicon)}):
        store.append(t.lexicon.where(F.col("run_id") == run_id))
    return L.lexicon_in_force(store.read(), runs)


def lexicon_change_impact(spark: SparkSession, tables_dir: str, run_id: int = 20) -> DataFrame:
    t = ReviewTables(spark, tables_dir)
    latest = VS.keep_latest_version(t.stored_rows())
    return LT.lexicon_change_impact(latest, t.entries(run_id - 1), t.entries(run_id))


# --- whole runs and their outputs ---------------------------------------------


def _batch_run(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    from reviewsift.plans.review_run import run_review_job
    from reviewsift.session import shared_dir

    t = ReviewTables(spark, tables_dir)
    rule = t.contract()
    return run_review_job(spark, t.feed_lines, rule, t.entries(), as_of, shared_dir(spark, "batch-run"))


def review_batch_run(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The whole job as one first run over every feed line; returns the written summary."""
    from reviewsift.sinks import outputs as O

    result = _batch_run(spark, tables_dir, as_of)
    return O.flat_summary(result.outputs.summary(result.stamp))


def sink_valid_invalid(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write valid and invalid feed lines unchanged; return them read back with their side."""
    from reviewsift.plans.review_run import checked_feed, stage
    from reviewsift.session import shared_dir
    from reviewsift.sinks import outputs as O

    t = ReviewTables(spark, tables_dir)
    root = shared_dir(spark, "lines")
    stamp = TF.run_stamp(as_of)
    checked = stage(checked_feed(t.feed_lines, t.contract()).select("value", "valid"), f"{root}/_staging/checked")
    outputs = O.RunOutputs(spark, root)
    O.write_lines(checked.where(F.col("valid")), outputs.path("valid"), stamp)
    O.write_lines(checked.where(~F.col("valid")), outputs.path("invalid"), stamp)
    return outputs.lines("valid", stamp).select(F.lit("valid").alias("side"), "value").unionByName(
        outputs.lines("invalid", stamp).select(F.lit("invalid").alias("side"), "value")
    )


def sink_processed(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    result = _batch_run(spark, tables_dir, as_of)
    return result.outputs.reviews("processed", result.stamp).drop("run_ts")


def sink_discarded(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    result = _batch_run(spark, tables_dir, as_of)
    return result.outputs.reviews("discarded", result.stamp).drop("run_ts")


def sink_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    result = _batch_run(spark, tables_dir, as_of)
    return result.outputs.summary(result.stamp).drop("run_ts")


def sink_run_snapshots(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows written per output under this run's stamp."""
    result = _batch_run(spark, tables_dir, as_of)
    return result.outputs.counts(result.stamp)


def review_history_run(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One run on top of the stored history; returns the current reviews over the union."""
    from reviewsift.plans.review_run import run_review_job
    from reviewsift.session import shared_dir

    t = ReviewTables(spark, tables_dir)
    rule = t.contract()
    root = shared_dir(spark, "history-run")
    store = H.HistoryStore(spark, f"{root}/history")
    store.append(H.typed_history(t.review_history))
    result = run_review_job(spark, t.feed_lines, rule, t.entries(), as_of, f"{root}/outputs", history=store)
    return result.current.select(*M.CURRENT_COLUMNS)


def run_rollback(spark: SparkSession, tables_dir: str, run_id: int = 13, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Take one run's reviews and words out of the store; returns the current reviews that change."""
    from reviewsift.plans.file_run import ReviewStore
    from reviewsift.plans.rollback import roll_back_run
    from reviewsift.session import shared_dir

    t = ReviewTables(spark, tables_dir)
    root = shared_dir(spark, "rollback")
    store = ReviewStore(spark, f"{root}/store")
    store.adopt(t.stored_rows(), t.lexicon)
    return roll_back_run(store, run_id, as_of, f"{root}/outputs")


def _replay(spark: SparkSession, tables_dir: str):
    from reviewsift.plans import replay as RP
    from reviewsift.plans.review_run import checked_feed
    from reviewsift.session import shared_dir

    t = ReviewTables(spark, tables_dir)
    rule = t.contract()
    snapshots = RP.completed_runs(t.runs)
    root = shared_dir(spark, "replay")
    store = H.HistoryStore(spark, f"{root}/history")
    checked = RP.stage_rows(checked_feed(t.feed_lines, rule), f"{root}/_staging/checked")
    store.append(H.typed_history(t.review_history))
    store.append(checked.where(F.col("valid")))
    summaries = RP.replay_runs(store.read(), checked, snapshots, L.lexicon_versions(t.lexicon), f"{root}/outputs")
    return summaries, snapshots


def run_sequence_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every completed run's summary snapshot, each at its own start time and lexicon."""
    summaries, _ = _replay(spark, tables_dir)
    return summaries


def summary_run_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    from reviewsift.plans import replay as RP

    summaries, snapshots = _replay(spark, tables_dir)
    return RP.summary_run_deltas(summaries, RP.previous_completed(snapshots, spark))


def processed_run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every completed run changes in the processed output of the one before it."""
    from reviewsift.plans import replay as RP
    from reviewsift.plans.run_changes import processed_changes

    t = ReviewTables(spark, tables_dir)
    return processed_changes(t.stored_rows(), RP.completed_runs(t.runs), L.lexicon_versions(t.lexicon))


def _loaded_with_position(t: ReviewTables) -> DataFrame:
    from reviewsift.plans.review_run import checked_feed

    return checked_feed(t.feed_lines, t.contract()).where(F.col("valid")).drop("value", "valid")


def _runs_in_order(t: ReviewTables) -> list[int]:
    rows = t.runs.select("run_id", F.unix_micros("started_at").alias("s")).orderBy("s", "run_id").collect()
    return [r.run_id for r in rows]


def run_restart_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history keyed by file and line after delivering every run, re-runs included."""
    from reviewsift.plans.keyed_history import PositionKeyedHistory
    from reviewsift.session import shared_dir

    t = ReviewTables(spark, tables_dir)
    root = shared_dir(spark, "keyed-history")
    columns = ["file_name", "line_no", "line_id", "run_id", "restaurant_id", "review_id", "text", "rating", "published_at"]
    incoming = H.typed_history(t.review_history).select(*columns).unionByName(_loaded_with_position(t).select(*columns))
    incoming.write.parquet(f"{root}/_staging/incoming")
    incoming = spark.read.schema(incoming.schema).parquet(f"{root}/_staging/incoming")
    # Runs are delivered one by one, the one with the earliest line first, and logged when complete.
    runs = incoming.groupBy("run_id").agg(F.min("line_id").alias("first")).orderBy("first").collect()
    store = PositionKeyedHistory(spark, root)
    for run in runs:
        store.append_once(incoming.where(F.col("run_id") == run.run_id), [run.run_id])
    stored = store.read()
    return incoming.limit(0) if stored is None else stored.select(*columns)


def current_reviews_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A current-version table merged run by run in start order."""
    from reviewsift.plans.keyed_history import CurrentVersionTable
    from reviewsift.session import shared_dir

    t = ReviewTables(spark, tables_dir)
    cols = ["restaurant_id", "review_id", "line_id", "text", "rating", "published_at", "published_ts", "run_id"]
    incoming = H.typed_history(t.review_history).select(*cols).unionByName(_loaded_with_position(t).select(*cols))
    root = shared_dir(spark, "current-table")
    staged = f"{root}/_staging/incoming"
    incoming.write.partitionBy("run_id").parquet(staged)
    table = CurrentVersionTable(spark, root)
    for run_id in _runs_in_order(t):
        batch = spark.read.parquet(staged).where(F.col("run_id") == F.lit(run_id))
        table.merge(batch.drop("run_id"), [run_id])
    return table.read().select("restaurant_id", "review_id", "line_id", "text", "rating", "published_at")


# --- streaming ------------------------------------------------------------------


class _StreamFolders:
    def __init__(self, spark: SparkSession, purpose: str):
        from reviewsift.session import shared_dir

        self.root = shared_dir(spark, purpose)

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


def _feed_stream(spark: SparkSession, t: ReviewTables, folders: _StreamFolders) -> DataFrame:
    from reviewsift.streaming import feed_stream as FS

    FS.stage_landing(t.read("feed_lines"), folders.landing)
    return FS.read_feed_stream(spark, folders.landing)


def feed_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed: valid typed rows to the history, invalid lines to quarantine."""
    from reviewsift.streaming import feed_stream as FS

    t = ReviewTables(spark, tables_dir)
    rule = t.contract()
    folders = _StreamFolders(spark, "stream-ingest")
    FS.ingest(_feed_stream(spark, t, folders), rule, folders.history, folders.quarantine, folders.checkpoint)
    return spark.read.parquet(folders.history).select(*FS.TYPED_COLUMNS)


def stream_validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from reviewsift.streaming import feed_stream as FS

    t = ReviewTables(spark, tables_dir)
    rule = t.contract()
    folders = _StreamFolders(spark, "stream-counts")
    FS.validation_counts(_feed_stream(spark, t, folders), rule, folders.counts, folders.checkpoint)
    counts = spark.read.parquet(folders.counts)
    return counts.select("run_id", "lines", "valid_lines", (F.col("lines") - F.col("valid_lines")).alias("invalid_lines"))


def masked_review_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from reviewsift.streaming import feed_stream as FS

    t = ReviewTables(spark, tables_dir)
    rule, entries = t.contract(), t.entries()
    folders = _StreamFolders(spark, "stream-masked")
    FS.masked_reviews(_feed_stream(spark, t, folders), rule, entries, folders.masked, folders.checkpoint)
    return spark.read.parquet(folders.masked)


def _current_stream(spark: SparkSession, tables_dir: str):
    from reviewsift.streaming import feed_stream as FS

    t = ReviewTables(spark, tables_dir)
    rule, entries = t.contract(), t.entries()
    folders = _StreamFolders(spark, "stream-current")
    H.typed_history(t.read("review_history")).select(*FS.TYPED_COLUMNS).write.parquet(folders.history_landing)
    history = spark.readStream.schema(
        spark.read.parquet(folders.history_landing).schema
    ).option("maxBytesPerTrigger", FS.BATCH_BYTES).parquet(folders.history_landing)
    feed = FS._typed(_feed_stream(spark, t, folders), rule).where("valid").select(*FS.TYPED_COLUMNS)
    FS.current_versions(history.unionByName(feed), folders.changes, folders.checkpoint)
    return folders, entries


def current_reviews_stream(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current reviews kept up to date while feed lines stream in on top of the history."""
    from reviewsift.streaming import feed_stream as FS

    folders, entries = _current_stream(spark, tables_dir)
    current = FS.read_current_versions(spark, folders.changes)
    return M.moderate(current, entries, as_of).select(*M.CURRENT_COLUMNS)


def restaurant_summary_stream(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Venue summaries maintained incrementally as reviews stream in on top of the history."""
    from reviewsift.streaming import feed_stream as FS
    from reviewsift.streaming import summary_state as SS

    t = ReviewTables(spark, tables_dir)
    rule, entries = t.contract(), t.entries()
    folders = _StreamFolders(spark, "stream-summary")
    H.typed_history(t.read("review_history")).select(*FS.TYPED_COLUMNS).write.parquet(folders.history_landing)
    history = spark.readStream.schema(
        spark.read.parquet(folders.history_landing).schema
    ).option("maxBytesPerTrigger", FS.BATCH_BYTES).parquet(folders.history_landing)
    feed = FS._typed(_feed_stream(spark, t, folders), rule).where("valid").select(*FS.TYPED_COLUMNS)
    tables = SS.maintain_summary(history.unionByName(feed), entries, as_of, folders.tables, folders.checkpoint)
    last = tables.latest()
    if last < 0:
        return S.restaurant_summary(M.moderate(t.stored_rows().limit(0), entries, as_of))
    return tables.summary(last)


def moderation_stream_run(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stream lines and words in on top of the history; returns every current review and the outputs it is in."""
    from reviewsift.streaming import moderation_stream as MS

    t = ReviewTables(spark, tables_dir)
    rule = t.contract()
    folders = _StreamFolders(spark, "stream-moderation")
    t.read("lexicon_lines").coalesce(1).sortWithinPartitions("entry_id").write.parquet(folders.word_landing)
    words = MS.read_word_stream(spark, folders.word_landing)
    reviews = MS.moderate_streams(_feed_stream(spark, t, folders), words, H.typed_history(t.review_history), rule, as_of, folders.root)
    return MS.with_routes(reviews.current())
