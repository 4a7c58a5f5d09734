"""Connected components of small made-up graphs."""

from syllabus.llm.components import connected_components
from syllabus.llm.staging import Staging


class _Counted(Staging):
    saved = 0

    def save(self, df):
        self.saved += 1
        return super().save(df)


def _components(spark, links):
    staging = _Counted(spark, "components-test")
    found = connected_components(spark.createDataFrame(links, "a long, b long"), staging).collect()
    assert len(found) == len({r.id for r in found})
    return {r.id: r.component for r in found}, staging.saved


def test_finished_stars_need_no_round(spark):
    found, saved = _components(spark, [(5, 1), (6, 1), (1, 7), (9, 8), (8, 8)])
    assert found == {1: 1, 5: 1, 6: 1, 7: 1, 8: 8, 9: 8}
    assert saved == 1


def test_chains_and_shared_neighbours(spark):
    chain = [(i, i + 1) for i in range(100, 130)]
    found, _ = _components(spark, chain + [(3, 2), (3, 1), (7, 7)])
    assert found == {i: 100 for i in range(100, 131)} | {1: 1, 2: 1, 3: 1}
