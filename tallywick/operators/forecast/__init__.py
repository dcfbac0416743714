"""Forecast many daily time series in parallel with a damped local trend model (Ng et al. 2020).

A *series* table has ``day``, ``actions`` and optional regressor columns, with no missing days in
any group of ``keys``. A single series has no keys. For days t = 1, 2, ... the model is::

    r[t] = actions[t] - trend_slope * t - beta . x[t]        where x holds the regressors
    e[t] = r[t] - (l[t-1] + phi * b[t-1])                    Student-t(nu) with scale obs_sigma
    l[t] = l[t-1] + phi * b[t-1] + rho_l * e[t]              level, with l[1] = r[1]
    b[t] = phi * b[t-1] + rho_b * rho_l * e[t]               local slope, with b[1] = 0

The damping factor ``phi`` is a hyperparameter and is not fitted. Event logs are aggregated to daily
counts first, so the largest group these operators process has one row per calendar day.
"""
