"""Recency, frequency and monetary (RFM) customer segmentation.

Metrics are one grouped aggregation over identified sale lines.  Scores are
quintiles: a customer's score is fixed by where its key falls among four cut
keys, the keys found at positions ``floor(k (n-1) / 5) + 1`` (k = 1..4) of
the sorted customers (see :func:`tillroll.functions.quintile_cut_positions`).
Finding those keys is exact and distributed (:mod:`tillroll.operators.ranking`);
applying them is a narrow projection, so no customer-sized join or
single-task window is ever needed.

* Recency is scored by value (``rank`` semantics), so equal recencies share a
  score and the most recent customers score 5.
* Frequency and Monetary are scored by position (``row_number`` semantics),
  ties broken by the customer id compared as text, so '10' comes before '9'.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (day_after, elapsed_days, quintile_cut_positions,
                                rfm_code, segment_of)
from tillroll.operators.ranking import count_after, exact_positions, rows_at_positions
from tillroll.operators.revenue import top_k
from tillroll.session import cut_lineage
from tillroll.schemas import REVENUE_TYPE, RFM_COLUMNS


def customer_activity(lines: DataFrame) -> DataFrame:
    """Per customer: latest purchase time, distinct invoices and spend.

    One aggregation; the distinct count is planned as a partial aggregation
    on (customer, invoice) first, so even a customer holding a third of all
    lines is spread over many tasks before the final merge.
    """
    return (lines.groupBy("CustomerID")
            .agg(F.max("InvoiceDate").alias("last_purchase"),
                 F.count_distinct("InvoiceNo").cast("long").alias("Frequency"),
                 F.sum("line_total").cast(REVENUE_TYPE).alias("Monetary")))


def analysis_date(lines: DataFrame) -> DataFrame:
    """One row: the latest sale time plus exactly 24 hours (NULL if none)."""
    return lines.agg(day_after(F.max("InvoiceDate")).alias("analysis_date"))


def rfm_metrics(lines: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Per customer: Recency (whole 24-hour periods from the latest purchase
    to the analysis date, at least 1), Frequency (distinct invoices) and
    Monetary (sum of line totals, repeats included).

    The analysis date is the latest purchase over all customers plus a day;
    it is read from the per-customer table as a scalar, so the lines are
    aggregated once.  With ``checkpoint`` the result is materialized in the
    shared folder, because scoring reads it several times.
    """
    activity = customer_activity(lines)
    if checkpoint:
        activity = cut_lineage(activity)
    anchor = day_after(activity.agg(F.max("last_purchase")).scalar())
    return activity.select(
        "CustomerID",
        elapsed_days(F.col("last_purchase"), anchor).cast("long").alias("Recency"),
        "Frequency", "Monetary")


@dataclass(frozen=True)
class QuintileCuts:
    """Cut keys of the three scores for ``n`` customers."""

    n: int
    recency: list[tuple]
    frequency: list[tuple]
    monetary: list[tuple]

    def recency_score(self) -> Column:
        """5 for the most recent customers down to 1."""
        return (F.lit(5) - count_after([F.col("Recency")], self.recency)).cast("int")

    def frequency_score(self) -> Column:
        return (F.lit(1) + count_after([F.col("Frequency"), F.col("CustomerID")],
                                       self.frequency)).cast("int")

    def monetary_score(self) -> Column:
        return (F.lit(1) + count_after([F.col("Monetary"), F.col("CustomerID")],
                                       self.monetary)).cast("int")


#: The metrics in the order in which :func:`_stacked` puts them.
_METRICS = ("Recency", "Frequency", "Monetary")


def _stacked(metrics: DataFrame) -> DataFrame:
    """One row per customer and metric, so that all metrics are ranked by one
    sort on (metric, value, CustomerID)."""
    pairs = F.array(*[F.struct(F.lit(i).alias("metric"), F.col(m).cast("decimal(38,7)").alias("value"))
                      for i, m in enumerate(_METRICS)])
    return metrics.select(F.explode(pairs).alias("p"), "CustomerID").select("p.*", "CustomerID")


_ORDER = ["metric", "value", "CustomerID"]


class CoincidingEdges(ValueError):
    """Raised in strict mode when two quintile edges of a score coincide."""


def interpolated_edges(value_at: dict[int, object], n: int, q: int = 5) -> list[float]:
    """The ``q + 1`` quantile edges (0, 1/q, ..., 1) of ``n`` sorted values
    with linear interpolation, from the values at the 1-based positions
    given by :func:`edge_positions`."""
    edges = []
    for k in range(q + 1):
        h = (n - 1) * k / q
        lo = int(h)
        below = float(value_at[lo + 1])
        above = float(value_at[min(lo + 2, n)])
        edges.append(below + (h - lo) * (above - below))
    return edges


def edge_positions(n: int, q: int = 5) -> list[int]:
    """1-based positions whose values fix the interpolated quantile edges."""
    out = set()
    for k in range(q + 1):
        lo = int((n - 1) * k / q)
        out.update({lo + 1, min(lo + 2, n)})
    return sorted(out)


def exact_cuts(metrics: DataFrame, strict: bool = False) -> QuintileCuts:
    """Exact quintile cut keys of ``metrics`` (materialized: read repeatedly).

    All three metrics are ranked in one distributed sort, and only the rows at
    the cut positions reach the driver.  With ``strict`` the job fails
    (:class:`CoincidingEdges`) where quintiles cannot be formed, instead of
    leaving a score unused: for one customer, or where Recency values are so
    tied that two interpolated edges are equal.  (Frequency and Monetary are
    binned on unique positions, whose edges always differ.)
    """
    n = metrics.count()
    if strict and n == 1:
        raise CoincidingEdges("one customer: all quintile edges coincide")
    positions = quintile_cut_positions(n)
    edges = edge_positions(n) if strict and n else []
    found = rows_at_positions(_stacked(metrics), _ORDER, edges + [
        i * n + p for i in range(len(_METRICS)) for p in positions])
    if edges:
        values = interpolated_edges({p: found[p]["value"] for p in edges}, n)
        if len(set(values)) < len(values):
            raise CoincidingEdges(f"Recency quintile edges coincide: {values}")
    recency, frequency, monetary = (
        [(found[i * n + p]["value"], found[i * n + p]["CustomerID"]) for p in positions]
        for i in range(len(_METRICS)))
    return QuintileCuts(n, [key[:1] for key in recency], frequency, monetary)


def approximate_cuts(metrics: DataFrame, accuracy: int = 10_000) -> QuintileCuts:
    """Quintile cut keys from a quantile sketch over all customers.

    The sketch gives each cut's value with a rank error of at most
    ``n / accuracy``, without a sort.  Only the customers tied at a cut value are
    ranked, by id, to find where the cut falls among them; so scores differ from
    the exact ones for customers next to a cut only.
    """
    n = metrics.count()
    positions = quintile_cut_positions(n)
    if not positions:
        return QuintileCuts(n, [], [], [])
    shares = [p / n for p in positions]
    sketch = metrics.agg(*[F.percentile_approx(F.col(m), shares, accuracy) for m in _METRICS]).first()
    cuts = [(i, p, v) for i, values in enumerate(sketch) for p, v in zip(positions, values)]
    counted = metrics.agg(*[c for i, _, v in cuts for c in (
        F.count_if(F.col(_METRICS[i]) < v), F.count_if(F.col(_METRICS[i]) == v))]).first()
    ranked = sorted({(i, v) for i, _, v in cuts if i})
    ties = {(i, v): counted[2 * k + 1] for k, (i, _, v) in enumerate(cuts)}
    before = {key: sum(ties[k] for k in ranked[:at]) for at, key in enumerate(ranked)}
    places = {}                  # of each cut among the tied customers, in order
    for k, (i, p, v) in enumerate(cuts):
        place = min(p - counted[2 * k], ties[i, v])
        if i and place > 0:
            places[i, p] = before[i, v] + place
    tied = F.lit(False)
    for i, v in ranked:
        tied = tied | ((F.col("metric") == i) & (F.col("value") == v))
    found = rows_at_positions(_stacked(metrics).where(tied), _ORDER, list(places.values()))
    keys = {(i, p): (v, found[places[i, p]]["CustomerID"] if (i, p) in places else "")
            for i, p, v in cuts}
    recency, frequency, monetary = ([keys[i, p] for p in positions] for i in range(len(_METRICS)))
    return QuintileCuts(n, [key[:1] for key in recency], frequency, monetary)


def score(metrics: DataFrame, cuts: QuintileCuts) -> DataFrame:
    """Scores, three-digit code and segment for every customer."""
    scored = metrics.select(
        "CustomerID", "Recency", "Frequency", "Monetary",
        cuts.recency_score().alias("R_score"),
        cuts.frequency_score().alias("F_score"),
        cuts.monetary_score().alias("M_score"))
    r, f, m = F.col("R_score"), F.col("F_score"), F.col("M_score")
    return scored.select(*scored.columns, rfm_code(r, f, m).alias("RFM_score"),
                         segment_of(r, f, m).alias("Segment")).select(*RFM_COLUMNS)


def rfm_segments(lines: DataFrame, approximate: bool = False,
                 strict: bool = False) -> DataFrame:
    """The RFM table from identified sale lines (see the module notes)."""
    metrics = rfm_metrics(lines)
    cuts = approximate_cuts(metrics) if approximate else exact_cuts(metrics, strict=strict)
    return score(metrics, cuts)


def recency_scores(metrics: DataFrame) -> DataFrame:
    cuts = exact_cuts(metrics)
    return metrics.select("CustomerID", "Recency", cuts.recency_score().alias("R_score"))


def frequency_scores(metrics: DataFrame) -> DataFrame:
    cuts = exact_cuts(metrics)
    return metrics.select("CustomerID", "Frequency",
                          cuts.frequency_score().alias("F_score"))


def monetary_scores(metrics: DataFrame) -> DataFrame:
    cuts = exact_cuts(metrics)
    return metrics.select("CustomerID", "Monetary",
                          cuts.monetary_score().alias("M_score"))


def monetary_rank(metrics: DataFrame) -> DataFrame:
    """Unique position 1..n by ascending Monetary, ties by id as text."""
    return exact_positions(metrics.select("CustomerID", "Monetary"),
                           ["Monetary", "CustomerID"], "position")


# ------------------------------------------------------------ summaries

def top_customers(rfm: DataFrame, k: int = 20,
                  columns: tuple[str, ...] = ("CustomerID", "Recency", "Frequency",
                                              "Monetary", "Segment")) -> DataFrame:
    """The ``k`` customers with the highest Monetary, numbered 1..k."""
    return top_k(rfm.select(*columns), k,
                 [F.col("Monetary").desc(), F.col("CustomerID").asc()])


def segment_counts(rfm: DataFrame) -> DataFrame:
    """Customers per segment that holds any."""
    return rfm.groupBy("Segment").agg(F.count(F.lit(1)).alias("Customers"))


def segment_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers of both RFM tables whose segments differ."""
    return (old.select("CustomerID", F.col("Segment").alias("old_segment"))
            .join(new.select("CustomerID", F.col("Segment").alias("new_segment")), "CustomerID")
            .where("old_segment != new_segment"))


def segment_revenue(rfm: DataFrame) -> DataFrame:
    """Customers, Monetary and share of all Monetary per segment."""
    total = rfm.agg(F.sum("Monetary")).scalar()
    per = rfm.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("Monetary").cast(REVENUE_TYPE).alias("monetary"))
    return per.select("Segment", "customers", "monetary",
                      (F.col("monetary").cast("double") / total.cast("double"))
                      .alias("share"))


def rfm_score_counts(rfm: DataFrame) -> DataFrame:
    """Customers per three-digit code, with the segment the code implies."""
    return (rfm.groupBy("RFM_score", "Segment")
            .agg(F.count(F.lit(1)).alias("customers")))
