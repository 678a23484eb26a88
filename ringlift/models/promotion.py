"""Champion/challenger evaluation of retrained scorecards against the stored ones."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from ringlift.functions.sql import literal, quote, explode_structs, struct_of
from ringlift.models.scorecard import Scorecard
from ringlift.operators.frames import project
from ringlift.operators.ranking import roc_auc

# Smaller AUC gains are treated as rounding noise.
MIN_AUC_GAIN = 1e-9


class ChampionChallenger(NamedTuple):
    """The current model (champion) and its candidate replacement (challenger)."""

    stored: Scorecard
    new: Scorecard


class PromotionDecision(NamedTuple):
    """Champion and challenger AUCs on the same rows. An AUC is None if there are no scores or a class is missing."""

    stored_auc: float | None
    new_auc: float | None

    @property
    def promoted(self) -> bool:
        return None not in self and self.new_auc - self.stored_auc > MIN_AUC_GAIN


def score_model_pairs(
    test_df: DataFrame, key_column: str, model_pairs: Mapping[str, ChampionChallenger]
) -> DataFrame:
    """Return one row per `model` and test row, with its `label`, `stored_score` and `new_score`."""
    score_columns, structs = {}, []
    for index, (name, (champion, challenger)) in enumerate(model_pairs.items()):
        score_columns |= {
            f"_stored_{index}": champion.probability(),
            f"_new_{index}": challenger.probability(),
        }
        structs.append(
            struct_of(
                model=literal(name),
                stored_score=f"_stored_{index}",
                new_score=f"_new_{index}",
            )
        )
    exploded_df = project(test_df, key_column, "label", **score_columns).selectExpr(
        quote(key_column), "label", explode_structs(structs)
    )
    return project(
        exploded_df, "model", key_column, "label", "stored_score", "new_score"
    )


def decide_promotions(
    scores_df: DataFrame, model_pairs: Mapping[str, ChampionChallenger]
) -> dict[str, PromotionDecision]:
    """Return a promotion decision for each model, given the output of `score_model_pairs`."""
    score_columns = ["stored_score", "new_score"]
    auc_df = roc_auc(
        scores_df.unpivot(["model", "label"], score_columns, "side", "score"),
        ["model", "side"],
    )
    aucs = {(row.model, row.side): row.auc for row in auc_df.collect()}
    return {
        name: PromotionDecision(*(aucs.get((name, column)) for column in score_columns))
        for name in model_pairs
    }
