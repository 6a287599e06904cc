"""Profile statistics without reference SQL, checked against pandas on the same table."""

import itertools
import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from idaudit.operators.profile.text import text_stats
from idaudit.plans import profile

NUMERIC = ["units_held", "holding_value", "spec_tax_rate", "line_no"]
STRINGS = ["acctno", "regcode", "title", "sex", "phone", "chn", "bvn", "status", "holder_type", "curr_code",
           "next_of_kin", "narration"]


def _alerts_brute(pdf: pd.DataFrame) -> set:
    out = set()
    n = len(pdf)
    for c in pdf.columns:
        s = pdf[c]
        non_null = s.dropna() if s.dtype != object else s[s.notna()]
        count = len(non_null)
        distinct = non_null.astype(str).nunique() if c not in NUMERIC else non_null.nunique()
        if distinct <= 1:
            out.add((c, "constant"))
        if count > 0 and distinct == count:
            out.add((c, "unique"))
        if c in STRINGS and distinct > 50 and distinct > 0.5 * count:
            out.add((c, "high_cardinality"))
        if s.isna().sum() > 0.1 * n:
            out.add((c, "missing"))
        if c in NUMERIC:
            vals = non_null.astype(float)
            if (vals == 0).sum() > 0.1 * count:
                out.add((c, "zeros"))
            finite = vals[np.isfinite(vals)]
            if len(finite) > 2 and finite.var() > 0 and abs(finite.skew()) > 20:
                out.add((c, "skewed"))
        if c in STRINGS and count and non_null.value_counts().iloc[0] > 0.8 * count:
            out.add((c, "imbalanced"))
    for a, b in itertools.combinations(sorted(NUMERIC), 2):
        x, y = pdf[a].astype(float), pdf[b].astype(float)
        ok = np.isfinite(x) & np.isfinite(y)
        if ok.sum() >= 2 and x[ok].var() > 0 and y[ok].var() > 0 and abs(np.corrcoef(x[ok], y[ok])[0, 1]) > 0.9:
            out.update({(a, "high_correlation"), (b, "high_correlation")})
    if pdf.astype(str).duplicated().any():
        out.add((None, "duplicates"))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_against_pandas(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    pdf = pq.read_table(os.path.join(folder, "registrar_holders.parquet")).to_pandas()
    got = {(r.column, r.alert) for r in profile.profile_alerts(spark, folder).collect()}
    assert got == _alerts_brute(pdf)


def test_variables_agree_with_parts(spark, small):
    v = {r.column: r for r in profile.profile_variables(spark, small).collect()}
    assert list(v) == [f.name for f in spark.read.parquet(os.path.join(small, "registrar_holders.parquet")).schema]
    q = {r.column: r for r in profile.profile_quantiles(spark, small).collect()}
    d = {r.column: r for r in profile.profile_distinct(spark, small).collect()}
    for c in NUMERIC:
        assert v[c].q50 == pytest.approx(q[c].q50) if q[c].q50 is not None else v[c].q50 is None
    for c, r in d.items():
        assert (v[c].distinct, v[c].unique) == (r.distinct, r.unique)
    report = {r.column: r.description for r in profile.table_profile_report(spark, small).collect()}
    assert report["bvn"] == "Sensitive Data (Hashed)" and report["units_held"] is None


def test_text_statistics_count_characters_once_per_value(spark):
    texts = ["Ab 1", "", None, "É\u2003ß٣", "😀😀", "\n\t x", "Ab 1"]
    df = spark.createDataFrame([(t, None, "") for t in texts], "`a.b` string, none string, empty string")
    stats = text_stats(df, df.columns)
    got = {r[0]: tuple(r)[1:] for r in stats.collect()}
    assert got == {"a.b": (0, 4, 3.0, 4.0, 18, 12, 3, 4, 3, 6), "none": (None,) * 10, "empty": (0, 0, 0.0, 0.0, 0, 0, 0, 0, 0, 0)}
    # Values don't go through a regular expression for each class of characters.
    assert "regexp_" not in stats._jdf.queryExecution().executedPlan().toString()
