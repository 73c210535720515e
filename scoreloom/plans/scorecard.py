"""Scorecard-table jobs: split, profile, binning, encoding, selection statistics.

The scorecard table is ``applications``: one credit application per row,
label ``creditability`` (1 = bad), application month ``month``. NaN is read
as NULL. Feature jobs return long tables keyed by (app_id, feature, ...), so
their width does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import safe_corr
from ..operators import binning as B
from ..operators import correlation as C
from ..operators import encoders as E
from ..operators import evaluation as V
from ..operators import profile as PR
from ..operators import scalers as SC
from ..session import new_output_dir
from ..sources.tables import nan_to_null, read_table

ID, LABEL, MONTH = "app_id", "creditability", "month"
NUMERIC = ["duration_in_month", "credit_amount", "installment_rate_in_percentage_of_disposable_income",
           "age_in_years", "number_of_existing_credits_at_this_bank"]
CATEGORICAL = ["status_of_existing_checking_account", "credit_history", "purpose", "savings_account_and_bonds",
               "present_employment_since", "personal_status_and_sex", "housing", "job"]
OOT_MONTH = "2020-05"
SPLIT_SEED = 88
TRAIN_SHARE = 0.70
RULE_THRESHOLD = 12366.0


def load_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, base_dir, "applications"))


def features_of(apps: DataFrame) -> list[str]:
    return [c for c in apps.columns if c not in (ID, MONTH, LABEL)]


def split_bucket(id_col: str = ID, seed: int = SPLIT_SEED) -> F.Column:
    """0..99 from one multiplicative-congruential step of the id and the seed.

    A function of the id alone: reruns and any partitioning give the same sets.
    """
    m = 2147483647
    h = F.pmod(F.pmod(F.col(id_col), F.lit(m)) * F.lit(48271) + F.lit(seed), F.lit(m))
    return F.pmod(h, F.lit(100))


def sample_sets(apps: DataFrame) -> DataFrame:
    """(app_id, sample_set): 'oot' for the hold-out month, else 'train' / 'valid' by the id rule."""
    s = (F.when(F.col(MONTH) == OOT_MONTH, F.lit("oot"))
         .when(split_bucket() < int(TRAIN_SHARE * 100), F.lit("train")).otherwise(F.lit("valid")))
    return apps.select(ID, s.alias("sample_set"))


def with_sets(apps: DataFrame) -> DataFrame:
    s = (F.when(F.col(MONTH) == OOT_MONTH, F.lit("oot"))
         .when(split_bucket() < int(TRAIN_SHARE * 100), F.lit("train")).otherwise(F.lit("valid")))
    return apps.withColumn("sample_set", s)


def scorecard_head(spark, base_dir):
    """First five applications by app_id, label column first, then the first four columns."""
    apps = read_table(spark, base_dir, "applications")
    return apps.orderBy(ID).limit(5).select(LABEL, *apps.columns[:4])


def sample_set_split(spark, base_dir):
    """Out-of-time month held out, the rest split 70/30 by id; each set written to its own folder."""
    sets = sample_sets(load_applications(spark, base_dir))
    out = new_output_dir(spark, "sample_set_split")
    sets.write.mode("overwrite").partitionBy("sample_set").parquet(out)
    return spark.read.parquet(out).select(ID, "sample_set")


def profile_columns(spark, base_dir):
    """Type, size, missing share, distinct count, moments and percentiles or frequent levels per column."""
    return PR.profile(read_table(spark, base_dir, "applications"))


def missrate_by_month(spark, base_dir):
    """Missing share of every feature per month and its sample std across months."""
    apps = read_table(spark, base_dir, "applications")
    return PR.missing_rate_by_month(apps, features_of(apps))


def impute_mean(spark, base_dir):
    """Numeric features with NULL replaced by the column mean."""
    return SC.impute_mean(load_applications(spark, base_dir), ID, NUMERIC)


def scale_minmax(spark, base_dir):
    """Numeric features scaled to 0..1."""
    return SC.scale_minmax(load_applications(spark, base_dir), ID, NUMERIC)


def scale_standard(spark, base_dir):
    """Numeric features standardised with the population std."""
    return SC.scale_standard(load_applications(spark, base_dir), ID, NUMERIC)


def numeric_binned(apps: DataFrame, keep=(LABEL, MONTH)) -> DataFrame:
    """(app_id, feature, x, label, month, bin) with six quantile bins per numeric feature."""
    edges = B.quantile_edges(apps, NUMERIC, 6)
    return B.apply_edges(B.to_long(apps, ID, NUMERIC, keep=list(keep)), edges)


def bin_quantile(spark, base_dir):
    """Six equal-frequency bins per numeric feature; -1 for missing values."""
    return numeric_binned(load_applications(spark, base_dir)).select(ID, "feature", "bin")


def bin_step_labels(spark, base_dir):
    """Six equal-width bins of credit_amount with interval labels."""
    return B.step_bins(load_applications(spark, base_dir), ID, "credit_amount", 6)


def bin_summary(spark, base_dir):
    """Row share and bad rate per quantile bin of each numeric feature."""
    binned = numeric_binned(load_applications(spark, base_dir))
    n = F.sum("rows").over(Window.partitionBy("feature"))
    agg = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("rows"),
                                               F.avg(F.col(LABEL).cast("double")).alias("bad_rate"))
    return agg.select("feature", "bin", "rows", (F.col("rows") / n).alias("share"), "bad_rate")


def _credit_bins(spark, base_dir):
    apps = load_applications(spark, base_dir)
    return B.step_bins(apps, ID, "credit_amount", 6).join(apps.select(ID, LABEL), ID)


def iv_table(spark, base_dir):
    """Good/bad counts, shares, WOE and IV of the equal-width credit_amount bins."""
    return B.iv_table(_credit_bins(spark, base_dir), "label", LABEL, "credit_amount")


def crosstab_margins(spark, base_dir):
    """Label counts per credit_amount bin label with an 'All' row and total column."""
    return B.crosstab_with_totals(_credit_bins(spark, base_dir), "label", LABEL)


def rule_flag(apps: DataFrame) -> F.Column:
    return F.when(F.col("credit_amount") > RULE_THRESHOLD, 1).otherwise(0).cast("int")


def credit_amount_rule(spark, base_dir):
    """1 when credit_amount exceeds the mined threshold 12366.0 (NULL gives 0)."""
    apps = load_applications(spark, base_dir)
    return apps.select(ID, rule_flag(apps).alias("rule_flag"))


def level_long(apps: DataFrame, features: list[str], keep=(LABEL,)) -> DataFrame:
    """(app_id, feature, level, ...) with the level as text, NULL kept as NULL."""
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level"))
                                for f in features]))
    return apps.select(ID, *keep, cells.alias("_c")).select(ID, "_c.feature", "_c.level", *keep)


def iv_all_features(spark, base_dir):
    """IV of every feature (numeric: quantile bins, categorical: levels); kept above 0.1, ranked."""
    apps = load_applications(spark, base_dir)
    num = numeric_binned(apps).select("feature", F.col("bin").cast("string").alias("level"), LABEL)
    cat = level_long(apps, [c for c in features_of(apps) if c not in NUMERIC]).select("feature", "level", LABEL)
    iv = B.information_value(num.unionByName(cat), "level", LABEL).where(F.col("iv") > 0.1)
    w = Window.orderBy(F.col("iv").desc(), "feature")
    return iv.select("feature", "iv", F.row_number().over(w).cast("int").alias("rank"))


def _train_long(apps: DataFrame, features: list[str]) -> tuple[DataFrame, DataFrame]:
    long = level_long(with_sets(apps), features, keep=(LABEL, "sample_set"))
    return long.where(F.col("sample_set") == "train"), long


def woe_fit_table(apps: DataFrame) -> DataFrame:
    train, _ = _train_long(apps, features_of(apps))
    return B.woe_fit(train, LABEL)


def woe_encode(spark, base_dir):
    """WOE per level fitted on train (table written), applied to all applications; unseen levels 0."""
    apps = load_applications(spark, base_dir)
    train, long = _train_long(apps, features_of(apps))
    table = B.woe_fit(train, LABEL)
    out = new_output_dir(spark, "woe_encode")
    table.write.mode("overwrite").parquet(out + "/woe_table")
    table = spark.read.parquet(out + "/woe_table")
    return B.apply_mapping(long.select(ID, "feature", "level"), table, "woe", 0.0, ID).select(ID, "feature", "woe")


def target_encode(spark, base_dir):
    """Smoothed target mean per categorical level fitted on train; prior for unseen levels."""
    apps = load_applications(spark, base_dir)
    cats = [c for c in features_of(apps) if c not in NUMERIC]
    train, long = _train_long(apps, cats)
    table, prior = E.target_fit(train, LABEL)
    return B.apply_mapping(long.select(ID, "feature", "level"), table, "code", prior, ID).select(ID, "feature", "code")


def psi_features(spark, base_dir, base_rows: int = 500):
    """PSI of each numeric feature between the first 500 applications (by app_id) and the rest."""
    apps = load_applications(spark, base_dir)
    first = apps.select(ID).orderBy(ID).limit(base_rows).withColumn("is_base", F.lit(True))
    marked = apps.join(F.broadcast(first), ID, "left").withColumn("is_base", F.coalesce("is_base", F.lit(False)))
    binned = numeric_binned(marked, keep=("is_base",))
    return B.psi(binned).select("feature", "psi", (F.col("psi") < 0.1).alias("keep"))


def badrate_by_month(spark, base_dir):
    """Bad rate and rows per quantile bin, numeric feature and month."""
    return B.badrate_by_month(numeric_binned(load_applications(spark, base_dir)), LABEL) \
        .select("feature", "bin", MONTH, "bad_rate", "rows")


def badrate_rank_variation(spark, base_dir):
    """Mean over bins of the std of bad-rate ranks across months; keep below 0.8."""
    return B.rank_variation(B.badrate_by_month(numeric_binned(load_applications(spark, base_dir)), LABEL))


def feature_evaluation(spark, base_dir):
    """Coverage and coefficient of variation of every precomputed order feature."""
    feats = nan_to_null(read_table(spark, base_dir, "order_features"))
    cols = [c for c in feats.columns if c.startswith("orderv1_")]
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).isNull().cast("double")).alias(f"{c}__m"),
                 F.stddev_pop(c).alias(f"{c}__s"), F.avg(c).alias(f"{c}__a")]
    row = feats.agg(*aggs).first()
    rows = []
    for c in cols:
        mean, sd = row[f"{c}__a"], row[f"{c}__s"]
        var = sd / mean if (mean not in (None, 0) and sd is not None) else None
        rows.append((c, 1 - row[f"{c}__m"], var, bool(var is not None and var < 0.8)))
    return spark.createDataFrame(rows, "feature string, cover_ratio double, variation double, keep_variation boolean")


def label_encode(spark, base_dir):
    """Sorted 0-based codes per categorical level ('nan' for NULL); the level table is written."""
    apps = load_applications(spark, base_dir)
    cats = [c for c in features_of(apps) if c not in NUMERIC]
    rows, table = E.label_encode(level_long(apps, cats, keep=()), ID)
    table.write.mode("overwrite").parquet(new_output_dir(spark, "label_encode") + "/levels")
    return rows.select(ID, "feature", "level", "code")


def ordinal_encode_seen(spark, base_dir):
    """Codes from 1 by first appearance in train; -1 unseen, -2 missing; the mapping is written."""
    apps = load_applications(spark, base_dir)
    cats = [c for c in features_of(apps) if c not in NUMERIC]
    train, long = _train_long(apps, cats)
    table = E.first_seen_codes(train, ID)
    table.write.mode("overwrite").parquet(new_output_dir(spark, "ordinal_encode_seen") + "/mapping")
    return E.ordinal_encode(long.select(ID, "feature", "level"), table, ID)


def one_hot_named(spark, base_dir):
    """Indicators '{feature}_{level}' for train levels plus unseen ('_-1') and missing ('_nan')."""
    apps = load_applications(spark, base_dir)
    cats = [c for c in features_of(apps) if c not in NUMERIC]
    train, long = _train_long(apps, cats)
    return E.one_hot_named(long.select(ID, "feature", "level"), E.train_levels(train, cats), ID)


def one_hot_matrix(spark, base_dir):
    """0/1 per train level (sorted, NULL as 'nan'); unseen levels give all zeros."""
    apps = load_applications(spark, base_dir)
    cats = [c for c in features_of(apps) if c not in NUMERIC]
    train, long = _train_long(apps, cats)
    return E.one_hot_sorted(long.select(ID, "feature", "level"), E.train_levels(train, cats, null_as="nan"), ID)


def corr_pearson(spark, base_dir):
    """Pearson r and n of every ordered pair of numeric features on pairwise complete rows."""
    return C.pearson_matrix(load_applications(spark, base_dir), NUMERIC)


def corr_spearman(spark, base_dir):
    """Spearman r (average ranks for ties) of every ordered pair of numeric features."""
    return C.spearman_matrix(load_applications(spark, base_dir), ID, NUMERIC)


def corr_kendall(spark, base_dir):
    """Kendall tau-b of every ordered pair of numeric features on the pair's complete rows."""
    return C.kendall_matrix(load_applications(spark, base_dir), ID, NUMERIC)


def pearson_pvalue(spark, base_dir):
    """n, r and the two-sided Student-t p-value of credit_amount against duration_in_month."""
    return C.pearson_with_pvalue(load_applications(spark, base_dir), "credit_amount", "duration_in_month")


def vif(spark, base_dir):
    """Uncentred VIF of each numeric feature on complete rows; keep below 10."""
    return C.gram_vif(load_applications(spark, base_dir), NUMERIC)


def chi2_select_k(spark, base_dir):
    """Chi-square of each numeric feature against the label (sums as counts), top five selected."""
    return C.chi2_scores(load_applications(spark, base_dir), NUMERIC, LABEL, 5)


def feature_time_correlation(spark, base_dir):
    """Pearson r of each numeric feature with the month's first-day epoch seconds."""
    apps = load_applications(spark, base_dir).where(F.col(MONTH).isNotNull())
    t = F.unix_timestamp(F.to_timestamp(F.concat(F.col(MONTH), F.lit("-01")), "yyyy-MM-dd")).cast("double")
    row = apps.select(t.alias("_t"), *NUMERIC).agg(*[safe_corr(F.col(f).cast("double"), "_t").alias(f)
                                                     for f in NUMERIC]).first()
    return spark.createDataFrame([(f, row[f]) for f in NUMERIC], "feature string, r double")


def p_to_score(spark, base_dir):
    """Monthly bad rates converted to scorecard points (pdo 60, base 600, odds 1/15)."""
    apps = load_applications(spark, base_dir).where(F.col(MONTH).isNotNull())
    rates = apps.groupBy(MONTH).agg(F.avg(F.col(LABEL).cast("double")).alias("p"))
    return rates.select(MONTH, "p", V.p_to_score("p").alias("score"))


def auc_exact(spark, base_dir):
    """Exact ROC AUC of credit_amount as a score for the label."""
    return V.auc_exact(load_applications(spark, base_dir), "credit_amount", LABEL)


def accuracy_by_set(spark, base_dir):
    """Accuracy of the credit-amount rule flag per sample set."""
    apps = with_sets(load_applications(spark, base_dir))
    return V.accuracy_by_group(apps.withColumn("rule_flag", rule_flag(apps)), "sample_set", "rule_flag", LABEL)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the jobs with a fixed result, run by the
# tests on the same Parquet tables.

APPS_SQL = """SELECT * REPLACE (CASE WHEN isfinite(credit_amount) OR isinf(credit_amount) THEN credit_amount END AS credit_amount)
FROM applications"""

SETS_SQL = f"""SELECT *, CASE WHEN month = '{OOT_MONTH}' THEN 'oot'
  WHEN ((app_id % 2147483647) * 48271 + {SPLIT_SEED}) % 2147483647 % 100 < {int(TRAIN_SHARE * 100)} THEN 'train'
  ELSE 'valid' END AS sample_set FROM ({APPS_SQL})"""


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _num_long(src: str = "a", extra: str = "creditability, month") -> str:
    return _union([f"SELECT app_id, '{f}' AS feature, CAST({f} AS DOUBLE) AS x, {extra} FROM {src}" for f in NUMERIC])


def _cat_long(src: str = "a", extra: str = "creditability", feats=CATEGORICAL) -> str:
    return _union([f"SELECT app_id, '{f}' AS feature, CAST({f} AS VARCHAR) AS level, {extra} FROM {src}"
                   for f in feats])


_EDGES = f"""edges AS (
  SELECT feature, list_distinct(quantile_cont(x, [1/6, 2/6, 3/6, 4/6, 5/6])) AS e
  FROM nl WHERE x IS NOT NULL GROUP BY feature)"""

_BINNED = f"""WITH a AS ({APPS_SQL}), nl AS ({_num_long()}), {_EDGES},
binned AS (
  SELECT nl.*, CAST(CASE WHEN x IS NULL THEN -1 ELSE len(list_filter(e, lambda v: v <= x)) END AS INTEGER) AS bin
  FROM nl JOIN edges USING (feature))"""

SCORECARD_HEAD_SQL = """SELECT creditability, app_id, month, status_of_existing_checking_account, duration_in_month
FROM applications ORDER BY app_id LIMIT 5"""

SAMPLE_SET_SPLIT_SQL = f"SELECT app_id, sample_set FROM ({SETS_SQL})"

MISSRATE_BY_MONTH_SQL = f"""WITH a AS ({APPS_SQL}),
l AS ({_union([f"SELECT month, '{f}' AS feature, CAST({f} IS NULL AS DOUBLE) AS m FROM a WHERE month IS NOT NULL"
               for f in NUMERIC + CATEGORICAL])}),
r AS (SELECT feature, month, avg(m) AS miss_rate FROM l GROUP BY feature, month)
SELECT feature, month, miss_rate, stddev_samp(miss_rate) OVER (PARTITION BY feature) AS miss_rate_std FROM r"""

IMPUTE_MEAN_SQL = f"""WITH a AS ({APPS_SQL})
SELECT app_id, {", ".join(f"coalesce(CAST({f} AS DOUBLE), (SELECT avg({f}) FROM a)) AS {f}" for f in NUMERIC)} FROM a"""

SCALE_MINMAX_SQL = f"""WITH a AS ({APPS_SQL}),
s AS (SELECT {", ".join(f"min({f}) AS lo_{i}, max({f}) AS hi_{i}" for i, f in enumerate(NUMERIC))} FROM a)
SELECT app_id, {", ".join(
    f"CASE WHEN {f} IS NULL THEN NULL WHEN hi_{i} = lo_{i} THEN 0.0 ELSE ({f} - lo_{i}) / (hi_{i} - lo_{i}) END AS {f}"
    for i, f in enumerate(NUMERIC))} FROM a, s"""

SCALE_STANDARD_SQL = f"""WITH a AS ({APPS_SQL}),
s AS (SELECT {", ".join(f"avg({f}) AS mu_{i}, stddev_pop({f}) AS sd_{i}" for i, f in enumerate(NUMERIC))} FROM a)
SELECT app_id, {", ".join(
    f"CASE WHEN {f} IS NULL THEN NULL WHEN sd_{i} = 0 THEN 0.0 ELSE ({f} - mu_{i}) / sd_{i} END AS {f}"
    for i, f in enumerate(NUMERIC))} FROM a, s"""

BIN_QUANTILE_SQL = f"""{_BINNED} SELECT app_id, feature, bin FROM binned"""

BIN_SUMMARY_SQL = f"""{_BINNED}
SELECT feature, bin, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share,
  avg(creditability) AS bad_rate FROM binned GROUP BY feature, bin"""

_STEP = """WITH a AS ({apps}),
m AS (SELECT min(credit_amount) AS lo, (max(credit_amount) - min(credit_amount)) / 6 AS w FROM a),
e AS (SELECT [lo + w, lo + 2 * w, lo + 3 * w, lo + 4 * w, lo + 5 * w] AS edges FROM m),
b AS (SELECT a.app_id, a.creditability, CASE WHEN credit_amount IS NULL THEN NULL
        ELSE CAST(len(list_filter(edges, lambda v: v <= credit_amount)) AS INTEGER) END AS bin, edges FROM a, e),
lab AS (SELECT app_id, creditability, bin,
  CASE WHEN bin IS NULL THEN NULL ELSE lpad(CAST(bin AS VARCHAR), 2, '0') || '.[' ||
    CASE WHEN bin = 0 THEN '-inf' ELSE CAST(edges[bin] AS VARCHAR) END || ' ~ ' ||
    CASE WHEN bin = 5 THEN 'inf' ELSE CAST(edges[bin + 1] AS VARCHAR) END || ')' END AS label FROM b)"""
_STEP = _STEP.format(apps=APPS_SQL)

BIN_STEP_LABELS_SQL = f"{_STEP} SELECT app_id, bin, label FROM lab"

CROSSTAB_MARGINS_SQL = f"""{_STEP}
SELECT coalesce(label, 'All') AS level, count(*) FILTER (creditability = 0) AS n0,
  count(*) FILTER (creditability = 1) AS n1, count(*) AS "all"
FROM lab WHERE label IS NOT NULL GROUP BY ROLLUP (label)"""

IV_TABLE_SQL = f"""{_STEP},
ct AS (SELECT coalesce(label, 'All') AS var_level, count(*) FILTER (creditability = 0) AS good,
  count(*) FILTER (creditability = 1) AS bad, count(*) AS total
  FROM lab WHERE label IS NOT NULL GROUP BY ROLLUP (label)),
t AS (SELECT ct.*, (SELECT count(*) FROM a) AS n,
  bad / max(CASE WHEN var_level = 'All' THEN bad END) OVER () AS p,
  good / max(CASE WHEN var_level = 'All' THEN good END) OVER () AS q FROM ct),
w AS (SELECT *, CASE WHEN var_level = 'All' THEN 0.0 WHEN p > 0 AND q > 0 THEN ln(p / q) END AS woe FROM t)
SELECT 'credit_amount' AS varname, var_level, good, bad, total, total / n AS factor_per,
  CASE WHEN total > 0 THEN bad / total END AS bad_per, p, q, woe,
  coalesce(sum(CASE WHEN var_level <> 'All' AND woe IS NOT NULL THEN (p - q) * woe END) OVER (), 0.0) AS iv
FROM w"""

CREDIT_AMOUNT_RULE_SQL = f"""SELECT app_id, CASE WHEN credit_amount > {RULE_THRESHOLD} THEN 1 ELSE 0 END AS rule_flag
FROM ({APPS_SQL})"""

IV_ALL_FEATURES_SQL = f"""{_BINNED},
lv AS (SELECT feature, CAST(bin AS VARCHAR) AS level, creditability FROM binned
       UNION ALL SELECT feature, level, creditability FROM ({_cat_long()})),
c AS (SELECT feature, level, count(*) FILTER (creditability = 1) AS b, count(*) FILTER (creditability = 0) AS g
      FROM lv GROUP BY feature, level),
pq AS (SELECT feature, b / sum(b) OVER (PARTITION BY feature) AS p, g / sum(g) OVER (PARTITION BY feature) AS q FROM c),
iv AS (SELECT feature, coalesce(sum(CASE WHEN p > 0 AND q > 0 THEN (p - q) * ln(p / q) END), 0.0) AS iv
       FROM pq GROUP BY feature)
SELECT feature, iv, CAST(row_number() OVER (ORDER BY iv DESC, feature) AS INTEGER) AS rank FROM iv WHERE iv > 0.1"""

_TRAIN_LONG = f"""WITH a AS ({SETS_SQL}),
l AS ({_cat_long(extra="creditability, sample_set", feats=NUMERIC + CATEGORICAL)}),
t AS (SELECT * FROM l WHERE sample_set = 'train')"""

WOE_ENCODE_SQL = f"""{_TRAIN_LONG},
c AS (SELECT feature, level, count(*) FILTER (creditability = 1) AS b, count(*) FILTER (creditability = 0) AS g
      FROM t GROUP BY feature, level),
w AS (SELECT feature, level, ln(((b + 1) / (sum(b) OVER (PARTITION BY feature) + 2))
        / ((g + 1) / (sum(g) OVER (PARTITION BY feature) + 2))) AS woe FROM c)
SELECT l.app_id, l.feature, coalesce(w.woe, 0.0) AS woe
FROM l LEFT JOIN w ON l.feature = w.feature AND l.level IS NOT DISTINCT FROM w.level"""

TARGET_ENCODE_SQL = f"""{_TRAIN_LONG},
lc AS (SELECT * FROM l WHERE feature IN ({", ".join(f"'{c}'" for c in CATEGORICAL)})),
pr AS (SELECT avg(creditability) AS prior FROM a WHERE sample_set = 'train'),
c AS (SELECT feature, level, count(*) AS n, avg(creditability) AS m FROM t
      WHERE feature IN ({", ".join(f"'{c}'" for c in CATEGORICAL)}) GROUP BY feature, level),
e AS (SELECT feature, level, CASE WHEN n = 1 THEN prior
        ELSE prior * (1 - 1 / (1 + exp(-(n - 1)))) + m / (1 + exp(-(n - 1))) END AS code FROM c, pr)
SELECT lc.app_id, lc.feature, coalesce(e.code, (SELECT prior FROM pr)) AS code
FROM lc LEFT JOIN e ON lc.feature = e.feature AND lc.level IS NOT DISTINCT FROM e.level"""

PSI_FEATURES_SQL = f"""{_BINNED},
base AS (SELECT app_id FROM a ORDER BY app_id LIMIT 500),
m AS (SELECT binned.*, app_id IN (SELECT app_id FROM base) AS is_base FROM binned),
c AS (SELECT feature, bin, count(*) FILTER (is_base) AS cb, count(*) FILTER (NOT is_base) AS ct FROM m GROUP BY ALL),
s AS (SELECT feature, cb / sum(cb) OVER (PARTITION BY feature) AS b, ct / sum(ct) OVER (PARTITION BY feature) AS t FROM c),
p AS (SELECT feature, coalesce(sum(CASE WHEN b > 0 AND t > 0 THEN (t - b) * ln(t / b) END), 0.0) AS psi
      FROM s GROUP BY feature)
SELECT feature, psi, psi < 0.1 AS keep FROM p"""

BADRATE_BY_MONTH_SQL = f"""{_BINNED}
SELECT feature, bin, month, avg(creditability) AS bad_rate, count(*) AS rows
FROM binned WHERE month IS NOT NULL GROUP BY feature, bin, month"""

BADRATE_RANK_VARIATION_SQL = f"""{_BINNED},
bm AS (SELECT feature, bin, month, avg(creditability) AS bad_rate FROM binned WHERE month IS NOT NULL GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY feature, month ORDER BY bad_rate)
        + (count(*) OVER (PARTITION BY feature, month, bad_rate) - 1) / 2.0 AS r FROM bm),
sd AS (SELECT feature, bin, stddev_samp(r) AS sd FROM r GROUP BY feature, bin),
v AS (SELECT feature, avg(sd) AS variation FROM sd GROUP BY feature)
SELECT feature, variation, coalesce(variation < 0.8, false) AS keep FROM v"""

LABEL_ENCODE_SQL = f"""WITH a AS ({APPS_SQL}),
l AS (SELECT app_id, feature, coalesce(level, 'nan') AS level FROM ({_cat_long(extra="1 AS one")})),
lv AS (SELECT DISTINCT feature, level FROM l),
c AS (SELECT feature, level, CAST(row_number() OVER (PARTITION BY feature ORDER BY level COLLATE "C") - 1 AS INTEGER)
      AS code FROM lv)
SELECT l.app_id, l.feature, l.level, c.code FROM l JOIN c USING (feature, level)"""

ORDINAL_ENCODE_SEEN_SQL = f"""{_TRAIN_LONG},
f AS (SELECT feature, level, min(app_id) AS first FROM t WHERE level IS NOT NULL
      AND feature IN ({", ".join(f"'{c}'" for c in CATEGORICAL)}) GROUP BY feature, level),
c AS (SELECT feature, level, CAST(row_number() OVER (PARTITION BY feature ORDER BY first, level) AS INTEGER) AS code FROM f)
SELECT l.app_id, l.feature, CAST(CASE WHEN l.level IS NULL THEN -2 WHEN c.code IS NULL THEN -1 ELSE c.code END AS INTEGER)
  AS code
FROM l LEFT JOIN c ON l.feature = c.feature AND l.level = c.level
WHERE l.feature IN ({", ".join(f"'{c}'" for c in CATEGORICAL)})"""

ONE_HOT_NAMED_SQL = f"""{_TRAIN_LONG},
lc AS (SELECT * FROM l WHERE feature IN ({", ".join(f"'{c}'" for c in CATEGORICAL)})),
lv AS (SELECT DISTINCT feature, level FROM t WHERE level IS NOT NULL
       AND feature IN ({", ".join(f"'{c}'" for c in CATEGORICAL)})),
ind AS (SELECT feature, feature || '_' || level AS indicator, level, 0 AS kind FROM lv
        UNION ALL SELECT DISTINCT feature, feature || '_-1', NULL, 1 FROM lc
        UNION ALL SELECT DISTINCT feature, feature || '_nan', NULL, 2 FROM lc)
SELECT lc.app_id, lc.feature, ind.indicator,
  CAST(CASE WHEN ind.kind = 0 THEN lc.level IS NOT DISTINCT FROM ind.level
       WHEN ind.kind = 2 THEN lc.level IS NULL
       ELSE lc.level IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lv WHERE lv.feature = lc.feature AND lv.level = lc.level)
  END AS INTEGER) AS value
FROM lc JOIN ind ON lc.feature = ind.feature"""

ONE_HOT_MATRIX_SQL = f"""{_TRAIN_LONG},
lc AS (SELECT app_id, feature, coalesce(level, 'nan') AS level FROM l
       WHERE feature IN ({", ".join(f"'{c}'" for c in CATEGORICAL)})),
lv AS (SELECT DISTINCT feature, coalesce(level, 'nan') AS level FROM t
       WHERE feature IN ({", ".join(f"'{c}'" for c in CATEGORICAL)}))
SELECT lc.app_id, lc.feature, lv.level, CAST(lc.level = lv.level AS INTEGER) AS value
FROM lc JOIN lv ON lc.feature = lv.feature"""

_PAIRS = [(a, b) for i, a in enumerate(NUMERIC) for b in NUMERIC[i:]]

CORR_PEARSON_SQL = f"""WITH a AS ({APPS_SQL}),
p AS ({_union([f'''SELECT '{x}' AS f1, '{y}' AS f2,
  CASE WHEN count({x} + {y}) >= 2 AND stddev_pop(CASE WHEN {y} IS NOT NULL THEN {x} END) > 0
   AND stddev_pop(CASE WHEN {x} IS NOT NULL THEN {y} END) > 0 THEN corr({x}, {y}) END AS r,
  count({x} + {y}) AS n FROM a''' for x, y in _PAIRS])})
SELECT f1, f2, r, n FROM p UNION ALL SELECT f2, f1, r, n FROM p WHERE f1 <> f2"""

CORR_SPEARMAN_SQL = f"""WITH a AS ({APPS_SQL}),
p AS ({_union([f'''SELECT '{x}' AS f1, '{y}' AS f2,
  CASE WHEN count(*) >= 2 AND stddev_pop(rx) > 0 AND stddev_pop(ry) > 0 THEN corr(rx, ry) END AS r, count(*) AS n
  FROM (SELECT rank() OVER (ORDER BY {x}) + (count(*) OVER (PARTITION BY {x}) - 1) / 2.0 AS rx,
               rank() OVER (ORDER BY {y}) + (count(*) OVER (PARTITION BY {y}) - 1) / 2.0 AS ry
        FROM a WHERE {x} IS NOT NULL AND {y} IS NOT NULL)''' for x, y in _PAIRS])})
SELECT f1, f2, r, n FROM p UNION ALL SELECT f2, f1, r, n FROM p WHERE f1 <> f2"""

# Kendall tau-b by comparing every pair of complete rows (the definition, quadratic in rows).
CORR_KENDALL_SQL = f"""WITH a AS ({APPS_SQL}),
p AS ({_union([f'''SELECT '{x}' AS f1, '{y}' AS f2, n,
  CASE WHEN (np - tx) > 0 AND (np - ty) > 0 THEN (c - d) / sqrt((np - tx) * (np - ty)) END AS tau_b
  FROM (SELECT count(*) AS n, count(*) * (count(*) - 1) / 2.0 AS np FROM a WHERE {x} IS NOT NULL AND {y} IS NOT NULL),
       (SELECT coalesce(sum(CASE WHEN sign(i.{x} - j.{x}) * sign(i.{y} - j.{y}) > 0 THEN 1 ELSE 0 END), 0) AS c,
               coalesce(sum(CASE WHEN sign(i.{x} - j.{x}) * sign(i.{y} - j.{y}) < 0 THEN 1 ELSE 0 END), 0) AS d,
               coalesce(sum(CASE WHEN i.{x} = j.{x} THEN 1 ELSE 0 END), 0) AS tx,
               coalesce(sum(CASE WHEN i.{y} = j.{y} THEN 1 ELSE 0 END), 0) AS ty
        FROM a i JOIN a j ON i.app_id < j.app_id
        WHERE i.{x} IS NOT NULL AND i.{y} IS NOT NULL AND j.{x} IS NOT NULL AND j.{y} IS NOT NULL)'''
             for x, y in _PAIRS])})
SELECT f1, f2, tau_b, n FROM p UNION ALL SELECT f2, f1, tau_b, n FROM p WHERE f1 <> f2"""

CHI2_SELECT_K_SQL = f"""WITH a AS ({APPS_SQL}),
l AS ({_num_long(extra="creditability AS c")}),
o AS (SELECT feature, c, count(*) AS rows, sum(coalesce(x, 0.0)) AS o FROM l GROUP BY feature, c),
e AS (SELECT *, rows / sum(rows) OVER (PARTITION BY feature) * sum(o) OVER (PARTITION BY feature) AS e FROM o),
s AS (SELECT feature, sum(CASE WHEN e <> 0 THEN (o - e) * (o - e) / e END) AS chi2 FROM e GROUP BY feature)
SELECT feature, chi2, CAST(row_number() OVER (ORDER BY chi2 DESC NULLS LAST, feature) AS INTEGER) AS rank,
  row_number() OVER (ORDER BY chi2 DESC NULLS LAST, feature) <= 5 AS selected FROM s"""

FEATURE_TIME_CORRELATION_SQL = f"""WITH a AS (SELECT *, CAST(epoch(strptime(month || '-01', '%Y-%m-%d')) AS DOUBLE) AS t
  FROM ({APPS_SQL}) WHERE month IS NOT NULL)
{_union([f'''SELECT '{f}' AS feature, CASE WHEN stddev_pop(CASE WHEN {f} IS NOT NULL THEN t END) > 0
  AND stddev_pop({f}) > 0 THEN corr({f}, t) END AS r FROM a''' for f in NUMERIC])}"""

P_TO_SCORE_SQL = f"""WITH a AS ({APPS_SQL}),
r AS (SELECT month, avg(creditability) AS p FROM a WHERE month IS NOT NULL GROUP BY month)
SELECT month, p, CASE WHEN p > 0 AND p < 1 THEN
  CAST(round_even(600 + 60 / ln(2) * ln(1 / 15) - 60 / ln(2) * ln(p / (1 - p)), 0) AS DOUBLE) END AS score FROM r"""

AUC_EXACT_SQL = f"""WITH a AS ({APPS_SQL}),
s AS (SELECT creditability AS y, rank() OVER (ORDER BY credit_amount)
        + (count(*) OVER (PARTITION BY credit_amount) - 1) / 2.0 AS r FROM a WHERE credit_amount IS NOT NULL),
t AS (SELECT count(*) FILTER (y = 1) AS n1, count(*) FILTER (y = 0) AS n0, sum(CASE WHEN y = 1 THEN r END) AS rs FROM s)
SELECT n1, n0, CASE WHEN n1 > 0 AND n0 > 0 THEN (rs - n1 * (n1 + 1) / 2.0) / (n1 * n0) END AS auc FROM t"""

ACCURACY_BY_SET_SQL = f"""WITH a AS ({SETS_SQL})
SELECT sample_set, count(*) AS rows,
  avg(CAST((CASE WHEN credit_amount > {RULE_THRESHOLD} THEN 1 ELSE 0 END) = creditability AS DOUBLE)) AS accuracy
FROM a GROUP BY sample_set"""

FEATURE_EVALUATION_SQL = """WITH o AS (SELECT * FROM order_features)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, 1 - avg(CAST(NOT (isfinite({c}) OR isinf({c})) OR {c} IS NULL AS DOUBLE)) AS cover_ratio,
  CASE WHEN avg(CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END) <> 0 THEN stddev_pop(CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END)
    / avg(CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END) END AS variation,
  coalesce(stddev_pop(CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END) / nullif(avg(CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END), 0)
    < 0.8, false) AS keep_variation FROM o"""
    for c in ["orderv1_age", "orderv1_history_order_num", "orderv1_overdue_num", "orderv1_max_overdue_days",
              "orderv1_mean_overdue_days", "orderv1_90_workday_application_amount_mean",
              "orderv1_90_weekend_application_amount_mean", "orderv1_30_has_overdue_0_order_no_cnt",
              "orderv1_180_has_overdue_1_application_amount_sum", "orderv1_365_application_amount_max",
              "orderv1_365_application_term_mean"])
