import weakref

from brewlayer.llm import memo
from brewlayer.llm.memo import Shared


class Built:
    def __init__(self, data):
        self.data = data


def test_what_a_task_builds_is_made_once_and_goes_with_the_task(spark, tmp_path):
    path, built = tmp_path / "file", []
    path.write_bytes(b"ab")

    def build(data):
        made = Built(data)
        built.append(weakref.ref(made))
        return made

    rows = Shared(spark, str(path)).in_task(build, lambda made, batch: made.data * batch, iter([1, 2]))
    assert next(rows) == b"ab" and built[0]() is not None
    assert list(rows) == [b"abab"]
    assert len(built) == 1 and built[0]() is None


def test_a_worker_gives_memory_back_once_its_task_ends(monkeypatch):
    freed = []
    monkeypatch.setattr(memo, "give_back", lambda: freed.append(1))
    rows = memo.tidy(lambda batches: (b + 1 for b in batches))(iter([1, 2]))
    assert next(rows) == 2 and not freed
    assert list(rows) == [3] and freed == [1]
