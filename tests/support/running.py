"""Run small queries concurrently, since a single one leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def running_ahead(request, spark, data_dir: str) -> Iterator[dict[Callable, Future]]:
    """Submit the `query` of each selected test in the requesting module. Yield Arrow result futures keyed by query."""
    selected_queries = (
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )

    def run_query(query: Callable):
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            query: pool.submit(run_query, query)
            for query in dict.fromkeys(selected_queries)
        }
    finally:
        pool.shutdown(cancel_futures=True)
