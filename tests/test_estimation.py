"""Cell totals fitted to known counts."""

from __future__ import annotations

import numpy as np
import pytest

from wavekit.plans.estimation import calibrate, calibrated_cell_totals, proportional_factors

DDL = "cell int, region string, kind string, total double, known double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fitted_totals_add_up_to_the_known_counts(spark, data_root, folder):
    cells = calibrated_cell_totals(spark, f"{data_root}/{folder}").toPandas()
    assert len(cells) > 50 and (cells.weight > 0).all()
    for label in ("STD_MBD", "Oulet_Type_Name"):
        sums = cells.groupby(label)[["fitted", "known_count"]].sum()
        assert np.allclose(sums.fitted, sums.known_count, rtol=1e-6)
    # The weights are a product of a factor of the region and one of the outlet type.
    logs = cells.assign(w=np.log(cells.weight)).groupby(["STD_MBD", "Oulet_Type_Name"]).w.agg(["min", "max"])
    assert np.allclose(logs["min"], logs["max"])
    table = logs["min"].unstack().dropna(axis=1)
    assert np.allclose(table.sub(table.iloc[:, 0], axis=0).std(), 0, atol=1e-6)


def test_scale_does_not_matter_and_fitting_totals_stay(spark):
    rows = [(1, "N", "a", 10.0, 12.0), (2, "N", "b", 20.0, 18.0), (3, "S", "a", 5.0, 3.0), (3, "S", "a", 5.0, 3.0), (4, "S", "b", 1.0, 5.0)]
    fitted = {}
    for scale in (1.0, 1000.0):
        df = spark.createDataFrame([(c, r, k, t * scale, n) for c, r, k, t, n in rows], DDL)
        fitted[scale] = [r.fitted for r in calibrate(df, "region", "kind", "total", "known").orderBy("cell").collect()]
    assert fitted[1.0] == pytest.approx(fitted[1000.0]) and len(fitted[1.0]) == 5
    settled = spark.createDataFrame([(c, r, k, n, n) for c, r, k, _, n in rows], DDL)
    assert all(r.fitted == r.total for r in calibrate(settled, "region", "kind", "total", "known").collect())
    assert calibrate(settled.limit(0), "region", "kind", "total", "known").count() == 0


def test_sums_out_of_reach_are_refused():
    with pytest.raises(ValueError, match="no factors"):
        proportional_factors(np.array([[1.0, 0.0], [0.0, 1.0]]), np.array([1.0, 2.0]), np.array([2.0, 1.0]))
