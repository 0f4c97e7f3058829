"""Job that computes feature attributions for the tree model's backtest."""

from pyspark.sql import DataFrame

from shelfcast.defaults import TREE_MODEL_TYPE
from shelfcast.models.explanation import monthly_contributions
from shelfcast.models.saved import load_model
from shelfcast.models.scoring import of_skus_with_history
from shelfcast.operators.encoding import filter_complete_rows
from shelfcast.plans.features import stored_inputs
from shelfcast.plans.training import stored_train_inputs
from shelfcast.sources.readers import Inputs
from shelfcast.sources.store import Store
from shelfcast.sources.tables import BACKTEST_EXPLANATION, TEST, TRAIN


def explain_backtest(store: Store, models: Inputs | None = None) -> DataFrame:
    """Write each feature's contribution to each SKU's monthly backtest prediction, with train medians as the baseline.

    The tree model is loaded from ``models`` if given, otherwise from the store.
    """
    with store.transaction() as txn:
        model = load_model(models or txn, TREE_MODEL_TYPE)
        _, medians = stored_train_inputs(txn)
        contributions = monthly_contributions(
            filter_complete_rows(stored_inputs(txn, TEST)), model, medians
        )
        return txn.replace(
            BACKTEST_EXPLANATION, of_skus_with_history(contributions, txn.read(TRAIN))
        )
