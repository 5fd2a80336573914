"""An n-gram language model with Good-Turing discounting and Katz backoff (Katz, 1987), trained on the full corpus.

`vocabulary` encodes texts as word ids, `estimation` builds one sharded table per order, and `scoring` backs off through
those tables for each token. No n-gram is pruned, and neither the vocabulary nor any table has to fit on one machine.
"""

from reelmart.llm.katz.model import KatzModel, fit_and_score

__all__ = ["KatzModel", "fit_and_score"]
