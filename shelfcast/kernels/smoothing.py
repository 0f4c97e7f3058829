"""Daily exponential smoothing, vectorised over a batch of SKUs and all candidate smoothing parameters."""

import numpy as np

from shelfcast.defaults import TOLERANCE

WEEK_DAYS = 7


def fit_best_smoothing_params(
    history: np.ndarray, first_weekday: int, param_grid: np.ndarray, warm_up_days: int
) -> dict[str, np.ndarray]:
    """Fit every (alpha, gamma) pair in ``param_grid`` to each row and select the pair with the lowest RMSE.

    Each series starts at its first non-zero value and must be longer than ``warm_up_days``. The level is
    initialised to the warm-up mean. Ties go to the first pair. ``weekday_effects`` start on Monday.
    """
    n_rows, n_days = history.shape
    alpha, gamma = param_grid.T
    first_sale = (history != 0).argmax(axis=1)[:, np.newaxis]
    first_update = first_sale + warm_up_days
    warm_up = np.take_along_axis(history, first_sale + np.arange(warm_up_days), axis=1)

    level = np.repeat(warm_up.mean(axis=1, keepdims=True), len(param_grid), axis=1)
    weekday_effects = np.zeros((WEEK_DAYS, *level.shape))
    sse = np.zeros_like(level)
    for day_idx in range(first_update.min(initial=n_days), n_days):
        effect = weekday_effects[(first_weekday + day_idx) % WEEK_DAYS]
        error = (history[:, [day_idx]] - level - effect) * (day_idx >= first_update)
        level += alpha * error
        effect += gamma * error
        sse += error**2

    rmse = np.sqrt(sse / (n_days - first_update))
    row_idx = np.arange(n_rows)
    best_idx = (rmse <= rmse.min(axis=1, keepdims=True) + TOLERANCE).argmax(axis=1)
    return {
        "alpha": alpha[best_idx],
        "gamma": gamma[best_idx],
        "fit_rmse": rmse[row_idx, best_idx],
        "level": level[row_idx, best_idx],
        "weekday_effects": weekday_effects[:, row_idx, best_idx].T,
    }
