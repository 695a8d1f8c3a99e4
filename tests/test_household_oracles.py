"""Household jobs against their reference SQL on the sf0.01 tables and the odd tables."""

import math

import pytest

from prismark.functions.distributions import incomplete_beta, t_two_sided_p
from prismark.plans import households as H
from prismark.plans.oracles import sql_for

from compare import assert_same
from conftest import odd_dir, sf_dir

JOBS = {
    "person_null_profile": H.null_profile,
    "person_rent_missing_by_tenure": H.rent_missing_by_tenure,
    "person_ingest_coerce": H.ingest_coerce,
    "household_label_conflicts": H.label_conflicts,
    "household_headless_members": H.headless_members,
    "household_label_repair": H.label_repair,
    "household_predictions_to_members": H.predictions_to_members,
    "household_member_rollup": H.member_rollup,
    "household_head_features": H.head_features,
    "household_class_shares": H.class_shares,
    "household_fill_scale": H.fill_scale,
    "household_correlated_drop": H.correlated_drop,
    "household_dependency_trend": H.dependency_trend,
    "household_checkpoint_roundtrip": H.checkpoint_roundtrip,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, where):
    d = sf_dir("0.01") if where == "sf0.01" else odd_dir()
    assert_same(JOBS[name](spark, d), sql_for(name), d)


def test_student_t_tail_matches_known_values():
    # two-sided tail probabilities from published t tables
    assert math.isclose(t_two_sided_p(1.0, 1.0), 0.5, rel_tol=1e-9)
    assert math.isclose(t_two_sided_p(2.228138852, 10.0), 0.05, rel_tol=1e-6)
    assert math.isclose(t_two_sided_p(2.0, 10.0), 0.0733880347, rel_tol=1e-6)
    assert t_two_sided_p(-3.0, 30.0) == t_two_sided_p(3.0, 30.0)
    assert t_two_sided_p(0.0, 5.0) == 1.0
    assert math.isclose(incomplete_beta(2.0, 3.0, 0.4), 0.5248, rel_tol=1e-9)


@pytest.mark.parametrize("t,dof", [(0.7, 3.0), (3.0, 30.0), (1.5, 7.5)])
def test_student_t_tail_matches_numeric_integral(t, dof):
    import numpy as np

    x = np.linspace(abs(t), abs(t) + 400.0, 2_000_001)
    logc = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
    dens = np.exp(logc - (dof + 1) / 2 * np.log1p(x * x / dof))
    tail = float(np.sum((dens[1:] + dens[:-1]) / 2 * np.diff(x)))
    assert math.isclose(t_two_sided_p(t, dof), 2 * tail, rel_tol=1e-4)


def test_target_correlations_laws(spark):
    out = {r["feature"]: r for r in H.target_correlations(spark, sf_dir("0.01")).collect()}
    assert len(out) == len(H.TARGET_CORRELATION_FEATURES)
    for r in out.values():
        for k in ("pearson", "spearman"):
            assert r[k] is None or -1.0 <= r[k] <= 1.0
        if r["spearman"] is not None:
            assert 0.0 <= r["p_value"] <= 1.0
            assert math.isclose(r["diff"], r["pearson"] - r["spearman"], abs_tol=1e-12)


def test_average_ranks_share_ties(spark):
    from prismark.operators.stats import add_average_rank

    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 5.0), ("b", 3.0), ("b", None)],
                               "g string, x double")
    got = sorted((r["g"], r["x"], r["rk"]) for r in add_average_rank(df, ["g"], "x", "rk").collect()
                 if r["x"] is not None)
    assert got == [("a", 1.0, 1.0), ("a", 2.0, 2.5), ("a", 2.0, 2.5), ("a", 5.0, 4.0), ("b", 3.0, 1.0)]
