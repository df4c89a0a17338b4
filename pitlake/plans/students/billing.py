"""Billing snapshots: documents, payment states, arrears and delinquency profiles.

Billing lines are rolled up to documents as they were visible at a cut-off
(period end, or each weekly Monday): payments dated after the cut-off are
masked.  Document states, arrears and totals are derived per student and
snapshot; delinquency profiles look back over previous regular periods.

Scale notes: a document is reduced to the few dates on which it changes before
cut-offs are joined; cut-off calendars are bounded (at most 38 per period) and are
broadcast; every per-student aggregate is a ``groupBy`` with map-side
combine; windows run over per-student period rows (a few per year), never
over raw lines.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.functions.periods import is_summer, period_ordinal
from pitlake.operators.contract import feature_contract
from pitlake.operators.lookup import bounded_broadcast
from pitlake.operators.windows import prior_rows_aggregates
from pitlake.plans.calendars import enrollment_periods, period_end_calendar, periods_of, weekly_calendar
from pitlake.plans.students.cleaning import clean_billing
from pitlake.sources.parquet_io import stored
from pitlake.sources.tables import load

# Receipt, invoice and bill of exchange: the documents that carry installments.
DOCUMENT_TYPES = ("BV", "FC", "LC")
CREDIT_NOTE = "NC"
# Grace days before a late payment counts as arrears, and the share of the
# amount that counts as paid in full.
GRACE_DAYS = 6
PAID_SHARE = Decimal("0.95")

STATE_NOT_PAID = "NO_PAGADO"
STATE_PAID = "PAGO_REGULAR"
STATE_CANCELLED = "ANULADO"
STATE_RECEIVABLE = "POR_COBRAR"
STATE_PAID_WITH_NOTE = "PAGO_NC"
STATE_PARTIAL = "PAGO_PARCIAL"
STATE_UNDETERMINED = "NO_DETERMINADO"
INVALID_STATES = (STATE_CANCELLED, STATE_UNDETERMINED)
PAID_STATES = (STATE_PAID, STATE_PAID_WITH_NOTE)

SNAPSHOT_KEYS = ["periodo", "cod_alumno", "cutoff"]
DOCUMENT = ["periodo", "cod_alumno", "cod_documento"]


# --- documents ----------------------------------------------------------------

# Type of a document whose lines have several: invoice before bill before receipt.
TYPE_ORDER = ("FC", "LC", "BV")


def document_changes(lines: DataFrame) -> DataFrame:
    """Every document as it stood from one date (``since``) until the next change (``until``, null for the last).

    A line counts from its due date on, its payment from the payment date on if that
    is later.  So a document changes on a few dates only, and a cut-off sees the
    state that holds on it, whatever the number of cut-offs.
    """
    due, paid = F.col("fecha_vencimiento"), F.col("fecha_pago")
    collected = F.col("cod_cobranza").isNotNull().cast("int")
    zero = F.lit(0).cast("decimal(18,2)")
    entered = {"amount": F.col("monto"), "due": due, "installment": F.col("nro_cuota"), "matricula": F.col("matricula"),
               "tuition": F.col("tuition"), "tipo_documento": F.col("tipo_documento"),
               "type_place": F.array_position(F.lit(list(TYPE_ORDER)), F.col("tipo_documento"))}
    kinds = dict(lines.select(*[c.alias(k) for k, c in entered.items()]).dtypes)
    line = F.struct(due.alias("since"), *[c.alias(k) for k, c in entered.items()], F.lit(1).alias("lines"),
                    F.when(paid.isNull(), F.col("monto_pagado")).otherwise(zero).alias("paid"), F.lit(None).cast("date").alias("paid_date"),
                    F.when(paid.isNull(), collected).otherwise(0).alias("has_collection"))
    payment = F.struct(F.greatest(due, paid).alias("since"), *[F.lit(None).cast(kinds[k]).alias(k) for k in entered], F.lit(0).alias("lines"),
                       F.col("monto_pagado").alias("paid"), paid.alias("paid_date"), collected.alias("has_collection"))
    dated = lines.where(F.col("tipo_documento").isin(*DOCUMENT_TYPES) & due.isNotNull())
    events = dated.select(*DOCUMENT, F.explode(F.when(paid.isNull(), F.array(line)).otherwise(F.array(line, payment))).alias("e")).select(
        *DOCUMENT, "e.*")
    folds = {k: F.max for k in entered} | {"type_place": F.min, "lines": F.sum, "paid": F.sum, "paid_date": F.max, "has_collection": F.max}
    by_date = events.groupBy(*DOCUMENT, "since").agg(*[fold(k).alias(k) for k, fold in folds.items()])
    order = Window.partitionBy(*DOCUMENT).orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    state = [fold(k).over(so_far).alias(k) for k, fold in folds.items()]
    return by_date.select(*DOCUMENT, "since", F.lead("since").over(order).alias("until"), *state).select(
        *DOCUMENT, "since", "until", "amount", F.col("paid").cast("decimal(18,2)").alias("paid"), "due", "paid_date", "installment",
        "has_collection", "lines", "tipo_documento", F.element_at(F.lit(list(TYPE_ORDER)), F.col("type_place").cast("int")).alias("first_type"),
        "matricula", "tuition")


def at_cutoffs(changes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """One row per document and cut-off of its period by which a line was due: its state on that date."""
    cal = bounded_broadcast(cutoffs.select("periodo", "cutoff"))
    holds = (F.col("since") <= F.col("cutoff")) & (F.col("until").isNull() | (F.col("cutoff") < F.col("until")))
    return changes.join(cal, "periodo").where(holds).drop("since", "until")


def credit_note_totals(lines: DataFrame) -> DataFrame:
    """Credit-note amount per target document (periodo, cod_documento).

    The target is the associated document id without its two-letter type prefix.
    """
    return (lines.where(F.col("tipo_documento") == CREDIT_NOTE)
            .select("periodo", F.expr("substring(cod_documento_asociado, 3)").alias("cod_documento"), "monto")
            .where("cod_documento IS NOT NULL")
            .groupBy("periodo", "cod_documento").agg(F.sum("monto").alias("nc")))


def net_credit_notes(lines: DataFrame) -> DataFrame:
    """Credit-note total and flag per receipt, invoice or bill; missing is 0."""
    docs = (lines.where(F.col("tipo_documento").isin(*DOCUMENT_TYPES))
            .select("periodo", "cod_alumno", "cod_documento").distinct())
    nc = credit_note_totals(lines)
    return docs.join(nc, ["periodo", "cod_documento"], "left").select(
        "periodo", "cod_alumno", "cod_documento",
        F.coalesce("nc", F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("nc"),
        F.when(F.col("nc").isNotNull(), 1).otherwise(0).alias("nc_docs"))


def _state_conditions() -> list[tuple[str, Column]]:
    paid, amount, nc = F.col("paid"), F.col("amount"), F.col("nc")
    has_date = F.col("paid_date").isNotNull()
    has_coll = F.col("has_collection") == 1
    full = paid >= F.lit(PAID_SHARE) * amount
    unpaid = (paid == 0) & ~has_coll & ~has_date & (nc == 0)
    return [
        (STATE_NOT_PAID, unpaid & (F.col("due") <= F.col("cutoff"))),
        (STATE_PAID, full & has_coll & has_date & (nc == 0)),
        (STATE_CANCELLED, (nc != 0) & (nc + amount <= 0)),
        (STATE_RECEIVABLE, unpaid & (F.col("due") > F.col("cutoff"))),
        (STATE_PAID_WITH_NOTE, (nc != 0) & (nc + amount > 0) & has_date & full),
        (STATE_PARTIAL, (nc == 0) & has_date & ~full),
    ]


def with_credit_notes(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``nc``, the document's credit-note total; missing is 0."""
    return documents.join(credit_note_totals(lines), ["periodo", "cod_documento"], "left").withColumn(
        "nc", F.coalesce("nc", F.lit(0).cast("decimal(18,2)")))


def with_state(docs: DataFrame) -> DataFrame:
    """Attach the payment state at the cut-off (first matching rule wins)."""
    conds = _state_conditions()
    state = None
    for name, cond in conds:
        state = F.when(cond, name) if state is None else state.when(cond, name)
    state = state.otherwise(STATE_UNDETERMINED)
    matched = sum(F.coalesce(c, F.lit(False)).cast("int") for _, c in conds)
    return docs.withColumn("state", state).withColumn("rules_matched", matched.cast("int"))


def arrears(due: Column, paid_date: Column, cutoff: Column) -> Column:
    """Days in arrears: paid (or cut-off) date minus due date minus grace, at least 0."""
    return F.greatest(F.lit(0), F.datediff(F.coalesce(paid_date, cutoff), due) - GRACE_DAYS)


def _arrears_columns() -> list[Column]:
    valid = ~F.col("state").isin(*INVALID_STATES)
    days = arrears(F.col("due"), F.col("paid_date"), F.col("cutoff"))
    tuition_sum = F.coalesce(F.sum(F.when(valid & (F.col("tuition") == 1), days)), F.lit(0)).cast("bigint")
    known = F.count_if(valid) > 0
    return [F.when(known, tuition_sum).alias("tuition_arrears_sum"),
            F.when(known, tuition_sum / F.count_if(valid)).cast("double").alias("tuition_arrears_mean"),
            F.avg(F.when(valid & (F.col("matricula") == 1), days)).cast("double").alias("fee_delay_mean")]


def arrears_per_student(docs: DataFrame) -> DataFrame:
    """Tuition arrears sum and mean, and mean fee delay, over valid documents; students without any have no row."""
    return docs.groupBy(*SNAPSHOT_KEYS).agg(*_arrears_columns()).where("tuition_arrears_sum IS NOT NULL")


# --- label: next installment ------------------------------------------------------

def next_installment_label(lines: DataFrame, weekly: DataFrame) -> DataFrame:
    """First installment of the student due strictly after each weekly cut-off.

    A training label: it looks ahead on purpose, so the paid date is the
    latest payment of the document regardless of the cut-off.

    Plan: documents are first reduced to the best candidate per distinct due
    date (bounded by calendar days per student-period, whatever the line
    count), then cut-offs and candidates are interleaved in one descending
    time order per student-period and each cut-off takes the minimum of the
    candidates seen so far.
    """
    docs = (lines.where(F.col("nro_cuota") >= 1).where(F.col("fecha_vencimiento").isNotNull())
            .groupBy("periodo", "cod_alumno", "cod_documento")
            .agg(F.max("fecha_vencimiento").alias("due"), F.max("nro_cuota").alias("nro"),
                 F.max("fecha_pago").alias("paid")))
    by_due = docs.groupBy("periodo", "cod_alumno", "due").agg(
        F.min(F.struct("due", "nro", "cod_documento", "paid")).alias("cand"))
    students = lines.select("periodo", "cod_alumno").distinct()
    cuts = students.join(bounded_broadcast(weekly.select("periodo", "cutoff")), "periodo")
    cand_type = by_due.schema["cand"].dataType
    events = (cuts.select("periodo", "cod_alumno", F.col("cutoff").alias("t"), F.lit(0).alias("tag"),
                          F.lit(None).cast(cand_type).alias("cand"))
              .unionByName(by_due.select("periodo", "cod_alumno", F.col("due").alias("t"),
                                         F.lit(1).alias("tag"), "cand")))
    w = (Window.partitionBy("periodo", "cod_alumno").orderBy(F.col("t").desc(), F.col("tag").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    best = events.withColumn("best", F.min("cand").over(w)).where("tag = 0")
    delay = F.datediff(F.col("best.paid"), F.col("best.due"))
    return best.select(
        "periodo", "cod_alumno", F.col("t").alias("cutoff"),
        F.col("best.nro").cast("int").alias("next_installment"),
        F.col("best.due").alias("next_due"), F.col("best.paid").alias("next_paid"),
        delay.cast("int").alias("delay"),
        F.when(F.col("best").isNull(), F.lit(None).cast("int"))
        .when(delay <= GRACE_DAYS, 1).otherwise(0).alias("paid_7d"))


# --- totals, pivot, ratios ------------------------------------------------------

def _doc_flags(docs: DataFrame) -> DataFrame:
    valid = ~F.col("state").isin(*INVALID_STATES)
    paid = F.col("state").isin(*PAID_STATES)
    on_time = paid & (F.datediff("paid_date", "due") <= GRACE_DAYS)
    return docs.select("*", valid.alias("_valid"), paid.alias("_paid"), on_time.alias("_on_time"))


def _cnt(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("int")


def _amt(cond: Column, col: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0).cast("decimal(28,2)")).cast("double")


def _total_columns() -> list[Column]:
    v, p, t = F.col("_valid"), F.col("_paid"), F.col("_on_time")
    scopes = {"": F.lit(True), "fee_": F.col("matricula") == 1, "tuition_": F.col("tuition") == 1}
    for ty in DOCUMENT_TYPES:
        scopes[f"{ty.lower()}_"] = F.col("tipo_documento") == ty
    aggs = []
    for pre, s in scopes.items():
        aggs += [
            _cnt(s).alias(f"{pre}docs"),
            _cnt(s & v).alias(f"{pre}docs_valid"),
            _cnt(s & p).alias(f"{pre}docs_paid"),
            _cnt(s & t).alias(f"{pre}docs_paid_7d"),
            _amt(s & v, "amount").alias(f"{pre}amount_issued"),
            _amt(s & p, "paid").alias(f"{pre}amount_paid"),
            _amt(s & t, "paid").alias(f"{pre}amount_paid_7d"),
        ]
    aggs += [
        _cnt(F.col("state") == STATE_CANCELLED).alias("docs_cancelled"),
        _cnt(F.col("state") == STATE_PARTIAL).alias("docs_partial"),
        _cnt(F.col("nc") != 0).alias("docs_with_credit_note"),
        F.coalesce(F.sum("nc"), F.lit(0)).cast("double").alias("credit_note_amount"),
    ]
    return aggs


def billing_totals(docs: DataFrame) -> DataFrame:
    """Counts and amounts issued, paid and paid on time per student and snapshot.

    Overall, by concept (fee, tuition) and by document type; cancelled
    documents; documents with a credit note and the credit-note amount.
    Issued amounts cover valid documents; document counts cover all.
    """
    return _doc_flags(docs).groupBy(*SNAPSHOT_KEYS).agg(*_total_columns())


INSTALLMENTS = (1, 2, 3, 4, 5, 6)


def _installment_columns(installments=INSTALLMENTS) -> list[Column]:
    n = F.col("installment")
    delay = F.datediff("paid_date", "due")
    aggs = []
    for k in installments:
        aggs += [F.max(F.when(n == k, 1).otherwise(0)).alias(f"installment_{k}_present"),
                 F.max(F.when(n == k, delay)).alias(f"installment_{k}_max_delay"),
                 F.max(F.when(n == k, F.col("paid_date"))).alias(f"installment_{k}_paid_date")]
    return aggs


def installment_pivot(docs: DataFrame, installments=INSTALLMENTS) -> DataFrame:
    """Per installment k: present flag, max payment delay in days, max paid date."""
    return docs.groupBy(*SNAPSHOT_KEYS).agg(*_installment_columns(installments))


def _ratio(a: str, b: str) -> Column:
    r = F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return F.coalesce(F.when(~F.isnan(r), r), F.lit(0.0))


def _ratio_columns() -> list[Column]:
    cols = [_ratio(f"{ty.lower()}_docs", "docs").alias(f"{ty.lower()}_share") for ty in DOCUMENT_TYPES]
    cols += [_ratio(f"{pre}docs_paid", f"{pre}docs").alias(f"{pre}paid_count_ratio")
             for pre in ("", "fee_", "tuition_", "bv_", "fc_")]
    cols += [_ratio(f"{pre}docs_paid_7d", f"{pre}docs").alias(f"{pre}paid_7d_count_ratio")
             for pre in ("fee_", "tuition_", "bv_", "fc_")]
    for pre in ("", "fee_", "tuition_"):
        cols += [_ratio(f"{pre}amount_paid", f"{pre}amount_issued").alias(f"{pre}paid_amount_ratio"),
                 _ratio(f"{pre}amount_paid_7d", f"{pre}amount_issued").alias(f"{pre}paid_7d_amount_ratio")]
    return cols


def billing_ratios(totals: DataFrame) -> DataFrame:
    """Eighteen ratios from :func:`billing_totals`; an undefined ratio is 0.

    Shares of the document types; documents paid, and paid within the days of
    grace, by concept and type; and the same by amount.
    """
    return totals.select(*SNAPSHOT_KEYS, *_ratio_columns())


# --- delinquency profiles ---------------------------------------------------------

MORA_LABELS = ["NO_MORA", "MOROSO_1", "MOROSO_2", "MOROSO_3", "MOROSO_4"]
PAGO_LABELS = ["PAGO_0", "PAGO_1", "PAGO_2", "PAGO_3", "PAGO_4"]
TIMING_LABELS = ["REG", "EXT"]
PROFILE_INSTALLMENTS = (2, 3, 4, 5)


def _label(weight: Column, labels: list[str]) -> Column:
    return F.when(weight.between(0, len(labels) - 1),
                  F.element_at(F.array(*[F.lit(x) for x in labels]), weight.cast("int") + 1))


def delinquency_measures(docs: DataFrame) -> DataFrame:
    """Per student and snapshot of a regular period: three delinquency weights.

    Over valid documents of installments 2 to 5: documents in arrears (0 to
    4), documents with a paid date (0 to 4), and timing 1 when at least half
    of the payments came after the snapshot's latest due date.  Counts above
    4 have no weight.  Also the inputs of the five-class profile.
    """
    d = docs.where(~is_summer("periodo") & F.col("installment").isin(*PROFILE_INSTALLMENTS)
                   & ~F.col("state").isin(*INVALID_STATES))
    late = arrears(F.col("due"), F.col("paid_date"), F.col("cutoff")) > 0
    g = d.groupBy(*SNAPSHOT_KEYS).agg(
        _cnt(late).alias("late_docs"),
        _cnt(F.col("paid_date").isNotNull()).alias("paid_docs"),
        F.max("due").alias("last_due"),
        F.collect_list(F.struct("paid_date", "installment")).alias("_payments"),
    )
    paid_after = F.size(F.filter("_payments", lambda x: x["paid_date"] > F.col("last_due")))
    all_after = F.forall(F.filter("_payments", lambda x: x["installment"].isin(*PROFILE_INSTALLMENTS)),
                         lambda x: F.coalesce(x["paid_date"] >= F.col("last_due"), F.lit(False)))
    four = F.size(F.array_distinct(F.transform("_payments", lambda x: x["installment"]))) == 4
    return g.select(
        *SNAPSHOT_KEYS, "late_docs", "paid_docs",
        F.when(F.col("late_docs") <= 4, F.col("late_docs")).alias("w_mora"),
        F.when(F.col("paid_docs") <= 4, F.col("paid_docs")).alias("w_pago"),
        F.when((F.col("paid_docs") > 0) & (paid_after * 2 >= F.col("paid_docs")), 1).otherwise(0).alias("w_timing"),
        (all_after & four).alias("all_paid_after_last_due"),
    )


def profile_step1(late_docs: Column, all_after: Column) -> Column:
    """Five-class profile of one snapshot: PERFIL 2 when installments 2 to 5
    were all paid on or after the latest due date, else by late documents."""
    return (F.when(all_after, "PERFIL 2").when(late_docs == 0, "PERFIL 1").when(late_docs == 1, "PERFIL 3")
            .when(late_docs == 2, "PERFIL 4").otherwise("PERFIL 5"))


def profile_final(cur: Column, prev: Column, prev2: Column) -> Column:
    """Smooth a profile over the current and two previous snapshots."""
    def weight(c):
        return (F.when(c == "PERFIL 1", 1).when(c == "PERFIL 3", 2).when(c == "PERFIL 4", 3)
                .when(c == "PERFIL 5", 4))
    w0, w1, w2 = weight(cur), weight(prev), weight(prev2)
    w1f = F.coalesce(w1, F.greatest(w0, w2))
    w2f = F.coalesce(w2, F.greatest(w0, w1f))
    total = w0 + w1f + w2f
    any2 = (F.coalesce(cur == "PERFIL 2", F.lit(False)) | F.coalesce(prev == "PERFIL 2", F.lit(False))
            | F.coalesce(prev2 == "PERFIL 2", F.lit(False)))
    return (F.when(any2, "PERFIL 2").when(total <= 3, "PERFIL 1").when(total <= 7, "PERFIL 3")
            .when(total <= 11, "PERFIL 4").otherwise("PERFIL 5"))


def _combined(*labels: Column) -> Column:
    return F.concat(labels[0], F.lit("_"), labels[1], F.lit("_"), labels[2])


def _history_labels(prefix_cols: dict[str, Column]) -> list[Column]:
    out = []
    for suffix, (m, p, t) in prefix_cols.items():
        ml = _label(F.bround(m, 0), MORA_LABELS).alias(f"mora_label{suffix}")
        pl = _label(F.bround(p, 0), PAGO_LABELS).alias(f"pago_label{suffix}")
        tl = _label(F.bround(t, 0), TIMING_LABELS).alias(f"timing_label{suffix}")
        out += [ml, pl, tl]
    return out


def delinquency_profile(measures: DataFrame) -> DataFrame:
    """Labels of the current period, the previous three and the last four.

    History labels map the null-skipping mean weight, rounded half to even,
    back to a label; combined labels join the three parts and are null when
    any part is.
    """
    w = Window.partitionBy("cod_alumno").orderBy("periodo")
    prev3 = w.rowsBetween(-3, -1)
    last4 = w.rowsBetween(-3, 0)
    base = measures.select(
        *SNAPSHOT_KEYS, "w_mora", "w_pago", "w_timing", "late_docs", "all_paid_after_last_due",
        F.avg("w_mora").over(prev3).alias("_m3"), F.avg("w_pago").over(prev3).alias("_p3"),
        F.avg("w_timing").over(prev3).alias("_t3"),
        F.avg("w_mora").over(last4).alias("_m4"), F.avg("w_pago").over(last4).alias("_p4"),
        F.avg("w_timing").over(last4).alias("_t4"))
    labeled = base.select(
        "*", *_history_labels({"": (F.col("w_mora"), F.col("w_pago"), F.col("w_timing")),
                               "_prev3": (F.col("_m3"), F.col("_p3"), F.col("_t3")),
                               "_last4": (F.col("_m4"), F.col("_p4"), F.col("_t4"))}))
    return labeled.select(
        *SNAPSHOT_KEYS,
        *[f"{m}_label{s}" for s in ("", "_prev3", "_last4") for m in ("mora", "pago", "timing")],
        _combined(F.col("mora_label"), F.col("pago_label"), F.col("timing_label")).alias("profile"),
        _combined(F.col("mora_label_prev3"), F.col("pago_label_prev3"),
                  F.col("timing_label_prev3")).alias("profile_prev3"),
        _combined(F.col("mora_label_last4"), F.col("pago_label_last4"),
                  F.col("timing_label_last4")).alias("profile_last4"),
        "late_docs", "all_paid_after_last_due")


def delinquency_class(measures: DataFrame) -> DataFrame:
    """Five-class profile per snapshot and its three-period smoothing."""
    w = Window.partitionBy("cod_alumno").orderBy("periodo")
    s1 = measures.withColumn("profile_class", profile_step1(F.col("late_docs"), F.col("all_paid_after_last_due")))
    return s1.select(*SNAPSHOT_KEYS, "profile_class",
                     profile_final(F.col("profile_class"), F.lag("profile_class", 1).over(w),
                                   F.lag("profile_class", 2).over(w)).alias("profile_class_final"))


def delinquency_weekly(weekly_measures: DataFrame, eop_periods: DataFrame) -> DataFrame:
    """Weekly labels and classes with history from the three preceding regular periods.

    History rows are each student's last weekly snapshot of the three
    regular periods that precede the row's period in the dataset.
    """
    regular = eop_periods.where(~is_summer("periodo")).select(
        "periodo", period_ordinal("periodo", 2).alias("_ord"))
    rw = Window.orderBy("_ord")
    # The period list is tiny (three a year): a global window over it is cheap.
    ranked = regular.withColumn("_rank", F.row_number().over(rw))
    lags = ranked.select("periodo", "_rank", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("lag"))
    hist_map = (lags.join(ranked.select(F.col("periodo").alias("hist_periodo"), F.col("_rank").alias("_hr")),
                          F.col("_hr") == F.col("_rank") - F.col("lag"))
                .select("periodo", "hist_periodo", "lag"))
    last_snap = weekly_measures.groupBy("periodo", "cod_alumno").agg(
        F.max_by(F.struct("w_mora", "w_pago", "w_timing", "late_docs", "all_paid_after_last_due"),
                 F.col("cutoff")).alias("last"))
    hist = (weekly_measures.select(*SNAPSHOT_KEYS)
            .join(F.broadcast(hist_map), "periodo")
            .join(last_snap.withColumnRenamed("periodo", "hist_periodo"), ["hist_periodo", "cod_alumno"])
            .groupBy(*SNAPSHOT_KEYS).agg(
                F.avg("last.w_mora").alias("_m3"), F.avg("last.w_pago").alias("_p3"),
                F.avg("last.w_timing").alias("_t3"),
                F.sum("last.w_mora").alias("_ms"), F.count("last.w_mora").alias("_mc"),
                F.sum("last.w_pago").alias("_ps"), F.count("last.w_pago").alias("_pc"),
                F.sum("last.w_timing").alias("_ts"), F.count("last.w_timing").alias("_tc"),
                F.max(F.when(F.col("lag") == 1, profile_step1(F.col("last.late_docs"),
                                                              F.col("last.all_paid_after_last_due")))).alias("_c1"),
                F.max(F.when(F.col("lag") == 2, profile_step1(F.col("last.late_docs"),
                                                              F.col("last.all_paid_after_last_due")))).alias("_c2")))
    m = weekly_measures.join(hist, SNAPSHOT_KEYS, "left")

    def with_current(s, c, cur):
        num = F.coalesce(F.col(s), F.lit(0)) + F.coalesce(cur, F.lit(0))
        den = F.coalesce(F.col(c), F.lit(0)) + F.when(cur.isNotNull(), 1).otherwise(0)
        return F.when(den > 0, num / den)

    labeled = m.select(
        "*", *_history_labels({"": (F.col("w_mora"), F.col("w_pago"), F.col("w_timing")),
                               "_prev3": (F.col("_m3"), F.col("_p3"), F.col("_t3")),
                               "_last4": (with_current("_ms", "_mc", F.col("w_mora")),
                                          with_current("_ps", "_pc", F.col("w_pago")),
                                          with_current("_ts", "_tc", F.col("w_timing")))}))
    cls = profile_step1(F.col("late_docs"), F.col("all_paid_after_last_due"))
    return labeled.select(
        *SNAPSHOT_KEYS,
        *[f"{k}_label{s}" for s in ("", "_prev3", "_last4") for k in ("mora", "pago", "timing")],
        _combined(F.col("mora_label"), F.col("pago_label"), F.col("timing_label")).alias("profile"),
        _combined(F.col("mora_label_prev3"), F.col("pago_label_prev3"),
                  F.col("timing_label_prev3")).alias("profile_prev3"),
        _combined(F.col("mora_label_last4"), F.col("pago_label_last4"),
                  F.col("timing_label_last4")).alias("profile_last4"),
        cls.alias("profile_class"),
        profile_final(cls, F.col("_c1"), F.col("_c2")).alias("profile_class_final"))


# --- assembled features -----------------------------------------------------------

# Window specifications over previous period-end rows: (feature, sizes, functions).
BILLING_WINDOW_SPECS = [
    (c, (2, 3, 4), ("sum", "avg", "count")) for c in (
        "docs", "docs_paid", "docs_paid_7d", "amount_issued", "amount_paid",
        "amount_paid_7d", "tuition_arrears_sum", "fee_delay_mean")
]

# Declared billing features and their defaults (counts, amounts and ratios
# default to 0; dates and labels stay null).
def billing_feature_defaults(columns: list[str]) -> dict[str, object]:
    out: dict[str, object] = {}
    for c in columns:
        if c in SNAPSHOT_KEYS or c == "snapshot":
            continue
        if ("label" in c or "profile" in c or c.endswith("paid_date") or c.startswith("next_")
                or c in ("delay", "paid_7d", "fee_delay_mean") or c.endswith("max_delay")):
            out[c] = "skip"
        else:
            out[c] = 0
    return out


class BillingSnapshots:
    """Shared intermediate plans of the billing job for one lake folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.raw = load(spark, base_dir, "billing")
        self.lines = clean_billing(self.raw)
        self.eop_cal = period_end_calendar(periods_of(self.raw))
        self.weekly_cal = weekly_calendar(enrollment_periods(spark, base_dir))

    @cached_property
    def changes(self) -> DataFrame:
        """States of all documents with their credit notes, stored for every kind of snapshot."""
        return stored(with_credit_notes(document_changes(self.lines), self.lines), "document-changes")

    def documents(self, weekly: bool = False) -> DataFrame:
        """Documents with their payment state at each period-end or weekly cut-off."""
        return with_state(at_cutoffs(self.changes, self.weekly_cal if weekly else self.eop_cal))

    def features(self, weekly: bool = False) -> DataFrame:
        """All features of a kind of snapshot, stored: one pass for sums and installments, one for delinquency."""
        docs = self.documents(weekly)
        sums = _doc_flags(docs).groupBy(*SNAPSHOT_KEYS).agg(*_total_columns(), *_installment_columns(), *_arrears_columns())
        totals = [c for c in sums.columns if not c.startswith("installment_") and "arrears" not in c and c != "fee_delay_mean"]
        rest = [c for c in sums.columns if c not in totals]
        out = sums.select(*totals, *_ratio_columns(), *rest)
        measures = stored(delinquency_measures(docs), "delinquency-measures")
        if weekly:
            parts = [delinquency_weekly(measures, self.eop_cal.select("periodo")), next_installment_label(self.lines, self.weekly_cal)]
        else:
            parts = [delinquency_profile(measures).drop("late_docs", "all_paid_after_last_due"), delinquency_class(measures)]
        for part in parts:
            out = out.join(part, SNAPSHOT_KEYS, "left")
        return stored(out, "billing-snapshots")


def _eop(docs_fn, spark, base_dir, cols):
    return docs_fn(BillingSnapshots(spark, base_dir)).select(*cols)


def build_document_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    b = BillingSnapshots(spark, base_dir)
    return at_cutoffs(document_changes(b.lines), b.eop_cal).select(
        "periodo", "cod_alumno", "cod_documento", "amount", "paid", "due", "paid_date",
        "installment", "has_collection", "lines")


def build_net_credit_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    return net_credit_notes(BillingSnapshots(spark, base_dir).lines)


def build_document_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return BillingSnapshots(spark, base_dir).documents().select(
        "periodo", "cod_alumno", "cod_documento", "state", "rules_matched")


def build_arrears_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrears_per_student(BillingSnapshots(spark, base_dir).documents()).drop("cutoff")


def build_next_installment_label(spark: SparkSession, base_dir: str) -> DataFrame:
    b = BillingSnapshots(spark, base_dir)
    return next_installment_label(b.lines, b.weekly_cal)


def build_billing_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_totals(BillingSnapshots(spark, base_dir).documents())


def build_installment_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return installment_pivot(BillingSnapshots(spark, base_dir).documents())


def build_billing_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_ratios(billing_totals(BillingSnapshots(spark, base_dir).documents()))


def build_delinquency_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return delinquency_profile(delinquency_measures(BillingSnapshots(spark, base_dir).documents())).drop(
        "late_docs", "all_paid_after_last_due")


def build_delinquency_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return delinquency_class(delinquency_measures(BillingSnapshots(spark, base_dir).documents()))


def build_delinquency_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    b = BillingSnapshots(spark, base_dir)
    return delinquency_weekly(delinquency_measures(b.documents(weekly=True)), b.eop_cal.select("periodo"))


def build_feature_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period-end billing features passed through the declared feature contract."""
    feats = BillingSnapshots(spark, base_dir).features()
    return feature_contract(feats, SNAPSHOT_KEYS, billing_feature_defaults(feats.columns))


def build_billing_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period-end and weekly billing features in one table keyed by snapshot.

    Window features look back over the student's previous period-end rows
    (summer rows count inside the frame but get no output row) and are
    shared by the weekly rows of the same period.
    """
    b = BillingSnapshots(spark, base_dir)
    eop = b.features()
    win = prior_rows_aggregates(eop.select("periodo", "cod_alumno", *{c for c, _, _ in BILLING_WINDOW_SPECS}),
                                ["cod_alumno"], "periodo", BILLING_WINDOW_SPECS)
    win = win.where(~is_summer("periodo")).drop(*{c for c, _, _ in BILLING_WINDOW_SPECS})
    weekly = b.features(weekly=True)
    eop = eop.withColumn("snapshot", F.lit("EOP"))
    weekly = weekly.withColumn("snapshot", F.lit("WEEK"))
    both = eop.unionByName(weekly, allowMissingColumns=True)
    both = both.join(win, ["periodo", "cod_alumno"], "left")
    contract = billing_feature_defaults(both.columns)
    return feature_contract(both, ["periodo", "cod_alumno", "snapshot", "cutoff"], contract)


# --- reference SQL (DuckDB) ------------------------------------------------------

def _clean_billing_cte() -> str:
    from pitlake.plans.sql_support import (
        clean_date_sql, clean_int_sql, clean_money_sql, clean_text_sql, period_sql,
    )
    t = clean_text_sql
    return f"""
typed AS (
  SELECT {period_sql()} AS periodo, {t('cod_alumno')} AS cod_alumno,
         {t('tipo_documento')} AS tipo_documento, {t('cod_documento')} AS cod_documento,
         {t('estado_documento')} AS estado_documento, {t('cod_cobranza')} AS cod_cobranza,
         {t('cod_documento_asociado')} AS cod_documento_asociado,
         CASE WHEN {t('matricula')} = 'SI' THEN 1 ELSE 0 END AS matricula,
         CASE WHEN coalesce({clean_int_sql('nro_cuota')}, 0) >= 1 OR {t('tuition')} = 'SI' THEN 1 ELSE 0 END AS tuition,
         {clean_money_sql('monto')} AS monto,
         coalesce({clean_money_sql('monto_pagado')}, 0) AS monto_pagado,
         coalesce({clean_int_sql('nro_cuota')}, 0) AS nro_cuota,
         {clean_date_sql('fecha_vencimiento')} AS fecha_vencimiento,
         {clean_date_sql('fecha_pago')} AS fecha_pago
  FROM billing),
lines AS (
  SELECT * FROM typed
  WHERE periodo IS NOT NULL AND cod_alumno IS NOT NULL
    AND NOT coalesce(tipo_documento IN ('XB', 'XD', 'PE'), false)
    AND NOT coalesce(estado_documento = 'AN', false)
    AND NOT (monto IS NULL OR monto = 0)
    AND NOT coalesce(cod_cobranza IS NULL AND tipo_documento = 'BV' AND estado_documento = 'CO', false)
    AND NOT coalesce(cod_cobranza IS NULL AND tipo_documento = 'ND', false))"""


def _documents_cte() -> str:
    from pitlake.plans.sql_support import period_end_cutoff_sql
    return f"""
dated AS (
  SELECT *, {period_end_cutoff_sql()} AS cutoff FROM lines WHERE tipo_documento IN ('BV', 'FC', 'LC')),
vis AS (
  SELECT *, (fecha_pago IS NULL OR fecha_pago <= cutoff) AS visible FROM dated
  WHERE fecha_vencimiento <= cutoff),
docs AS (
  SELECT periodo, cod_alumno, cod_documento, max(cutoff) AS cutoff, max(monto) AS amount,
         sum(CASE WHEN visible THEN monto_pagado ELSE 0 END) AS paid,
         max(fecha_vencimiento) AS due, max(CASE WHEN visible THEN fecha_pago END) AS paid_date,
         max(nro_cuota) AS installment,
         max(CASE WHEN visible AND cod_cobranza IS NOT NULL THEN 1 ELSE 0 END) AS has_collection,
         count(*) AS lines, max(matricula) AS matricula, max(tuition) AS tuition
  FROM vis GROUP BY periodo, cod_alumno, cod_documento),
nc AS (
  SELECT periodo, substr(cod_documento_asociado, 3) AS cod_documento, sum(monto) AS nc
  FROM lines WHERE tipo_documento = 'NC' AND cod_documento_asociado IS NOT NULL GROUP BY 1, 2),
conds AS (
  SELECT d.*, coalesce(nc.nc, 0) AS ncv,
    (paid = 0 AND has_collection = 0 AND paid_date IS NULL AND coalesce(nc.nc, 0) = 0) AS c1,
    (paid >= 0.95 * amount AND has_collection = 1 AND paid_date IS NOT NULL AND coalesce(nc.nc, 0) = 0) AS c2,
    (coalesce(nc.nc, 0) <> 0 AND coalesce(nc.nc, 0) + amount <= 0) AS c3,
    (coalesce(nc.nc, 0) <> 0 AND coalesce(nc.nc, 0) + amount > 0 AND paid_date IS NOT NULL
       AND paid >= 0.95 * amount) AS c4,
    (coalesce(nc.nc, 0) = 0 AND paid_date IS NOT NULL AND paid < 0.95 * amount) AS c5
  FROM docs d LEFT JOIN nc USING (periodo, cod_documento)),
status AS (
  SELECT *, CASE WHEN c1 THEN 'NO_PAGADO' WHEN c2 THEN 'PAGO_REGULAR' WHEN c3 THEN 'ANULADO'
                 WHEN c4 THEN 'PAGO_NC' WHEN c5 THEN 'PAGO_PARCIAL' ELSE 'NO_DETERMINADO' END AS state,
         CAST(c1 AS INT) + CAST(c2 AS INT) + CAST(c3 AS INT) + CAST(c4 AS INT) + CAST(c5 AS INT) AS rules_matched
  FROM conds)"""


DOCUMENT_ROLLUP_SQL = "WITH " + _clean_billing_cte() + "," + _documents_cte() + """
SELECT periodo, cod_alumno, cod_documento, amount, paid, due, paid_date, installment,
       has_collection, lines FROM docs"""

NET_CREDIT_NOTES_SQL = "WITH " + _clean_billing_cte() + "," + _documents_cte() + """,
all_docs AS (SELECT DISTINCT periodo, cod_alumno, cod_documento FROM lines WHERE tipo_documento IN ('BV', 'FC', 'LC'))
SELECT a.periodo, a.cod_alumno, a.cod_documento, CAST(coalesce(nc.nc, 0) AS DECIMAL(18,2)) AS nc,
       CASE WHEN nc.nc IS NULL THEN 0 ELSE 1 END AS nc_docs
FROM all_docs a LEFT JOIN nc USING (periodo, cod_documento)"""

DOCUMENT_STATUS_SQL = "WITH " + _clean_billing_cte() + "," + _documents_cte() + """
SELECT periodo, cod_alumno, cod_documento, state, rules_matched FROM status"""

ARREARS_DAYS_SQL = "WITH " + _clean_billing_cte() + "," + _documents_cte() + """,
counted AS (
  SELECT *, greatest(0, date_diff('day', due, coalesce(paid_date, cutoff)) - 6) AS arrears
  FROM status WHERE state NOT IN ('ANULADO', 'NO_DETERMINADO'))
SELECT periodo, cod_alumno,
       CAST(coalesce(sum(CASE WHEN tuition = 1 THEN arrears END), 0) AS BIGINT) AS tuition_arrears_sum,
       coalesce(sum(CASE WHEN tuition = 1 THEN arrears END), 0) / count(*) AS tuition_arrears_mean,
       avg(CASE WHEN matricula = 1 THEN arrears END) AS fee_delay_mean
FROM counted GROUP BY periodo, cod_alumno"""

CLEAN_BILLING_SQL = "WITH " + _clean_billing_cte() + """
SELECT periodo, cod_alumno, tipo_documento, cod_documento, estado_documento, cod_cobranza,
       cod_documento_asociado, matricula, tuition, monto, monto_pagado, nro_cuota,
       fecha_vencimiento, fecha_pago FROM lines"""
