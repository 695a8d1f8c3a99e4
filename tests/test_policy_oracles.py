"""Policy jobs against their reference SQL on the sf0.01 tables and the odd tables."""

import pytest

from prismark.plans import policies as P
from conftest import odd_dir

JOBS = {
    "policy_column_catalog": P.column_catalog,
    "policy_binary_counts": P.binary_counts,
    "policy_cardinality": P.cardinality,
    "policy_sentinel_profile": P.sentinel_profile,
    "policy_sparse_column_drop": P.sparse_column_drop,
    "policy_variance_filter": P.variance_filter,
    "policy_nullity_by_id_range": P.nullity_by_id_range,
    "policy_corr_matrix": P.corr_matrix,
    "policy_mutual_information": P.mutual_information,
    "policy_feature_gini": P.feature_gini,
    "policy_polynomial_terms": P.polynomial_features,
    "policy_standard_scale": P.standard_scaled,
    "policy_target_encoding": P.target_encoding,
    "policy_feature_crosses": P.feature_crosses,
    "policy_kfold": P.kfold_job,
    "policy_sample_fraction": P.sample_tenth,
    "policy_undersample": P.undersample_job,
    "policy_top_values": P.top_values,
    "policy_row_numbering": P.row_numbering,
    "policy_ingest_clean": P.ingest_clean,
    "policy_scoring_drift": P.scoring_drift,
}


def test_fold_target_encoding_matches_brute_force(spark):
    """Each labelled row's encoding comes only from labelled rows outside its fold;
    unlabelled rows average the five fold encoders."""
    import math

    import numpy as np

    d = odd_dir()
    got = P.fold_target_encoding_job(spark, d).toPandas().set_index("id")
    raw = P.distinct_policies(spark, d).select("id", "target", *P.POLICY_CAT).toPandas().set_index("id")
    lab = raw[raw.target.notna()].join(got["fold"])

    def encoder(train, c):
        prior = train.target.mean()
        s = train[train[c] != -1].groupby(c).target.agg(["count", "mean"])
        w = 1 / (1 + np.exp(-(s["count"] - 200) / 10))
        return prior, (prior * (1 - w) + s["mean"] * w).to_dict()

    for c in ["ps_car_11_cat", "ps_ind_05_cat", "ps_car_01_cat"]:
        fitted = [encoder(lab[lab.fold != f], c) for f in range(5)]
        for pid, row in raw.iterrows():
            fold = got.at[pid, "fold"]
            if not math.isnan(fold):
                prior, table = fitted[int(fold)]
                want = table.get(row[c], prior)
            else:
                want = float(np.mean([t.get(row[c], p) for p, t in fitted]))
            assert math.isclose(got.at[pid, f"enc_{c}"], want, rel_tol=1e-9, abs_tol=1e-12), (pid, c)
