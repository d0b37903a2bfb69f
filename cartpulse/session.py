"""SparkSession builders and helpers. Every job can also run in a caller-provided session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    # Joins rely on AQE to split skewed partitions and choose broadcasts from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Parquet skips pages by value for IN lists up to this size, and by min/max for longer ones.
    "spark.sql.parquet.pushdown.inFilterThreshold": "256",
    # Recording a Python call site for every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default cache size of 100, preventing reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Share the codegen cache across streaming queries to avoid recompiling the same classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, using the `spark-submit` master."""
    builder = SparkSession.builder.appName("cartpulse")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for tests and experiments."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(settings or {})})


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def meanwhile(*actions: Callable[[], object]) -> Iterator[list[Future]]:
    """Run Spark actions in background threads and wait for them when the block exits.

    This keeps the cluster utilized while each action's last tasks finish. Actions inherit the
    caller's job group, so stopping a query cancels them too. If any action fails, its exception
    is raised after all have completed.
    """
    inherit_context = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_context(action)) for action in actions]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(
    main_action: Callable[[], Any], *background_actions: Callable[[], object]
) -> Any:
    """Run independent Spark actions concurrently and return the result of `main_action`."""
    with meanwhile(*background_actions):
        return main_action()
