"""A bounded memory of results by word, for work that repeats over a corpus."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa


class Memo(dict):
    """``memo[key]`` computes ``make(key)`` once and then remembers it.

    When it holds ``limit`` keys, those not asked for since the last time that
    happened are forgotten.  Strings longer than ``longest`` are computed each time,
    so that odd input cannot fill the memory.
    """

    def __init__(self, make, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest, self.older = make, limit, longest, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if isinstance(key, int) or len(key) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class Shared:
    """A file's bytes, broadcast once, and what each Python worker builds from them.

    ``shared.get(build)`` returns ``build(bytes)``, made once per worker process.
    """

    _built: dict = {}

    def __init__(self, spark, path: str):
        import hashlib

        with open(path, "rb") as file:
            data = file.read()
        self.key = hashlib.sha256(data).hexdigest()
        self.data = spark.sparkContext.broadcast(data)

    def get(self, build):
        key = (self.key, build.__module__, build.__qualname__)
        if key not in self._built:
            self._built[key] = build(self.data.value)
        return self._built[key]

    def in_task(self, build, work, batches):
        """Yield ``work(built, batch)`` for all batches of a task; ``built`` lasts no longer than the task.

        Workers outlive their tasks, and a tokenizer with what it remembers takes hundreds of
        megabytes that later work needs.
        """
        built = build(self.data.value)
        try:
            for batch in batches:
                yield work(built, batch)
        finally:
            del built
            give_back()


def give_back() -> None:
    """Return freed memory to the system, as far as the C library has a call for it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def free_worker() -> None:
    """Forget what work of another kind built in this Python worker, and give its memory back."""
    if Shared._built:
        Shared._built.clear()
        give_back()


def tidy(work):
    """``work`` on a task's batches, after which the Python worker gives back what it no longer uses.

    Idle workers stay with their executor for a while, next to those of other steps.
    """
    def run(batches):
        free_worker()
        try:
            yield from work(batches)
        finally:
            give_back()

    return run
