"""Helpers to build large expressions once per application and evaluate them once per row."""

from collections.abc import Callable, Iterable
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, explode
from pyspark.sql.utils import get_active_spark_context


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize the expressions that ``build`` creates from column names and constants.

    Every operator in an expression costs several JVM calls, which add up to a second for a full
    address. Expressions are immutable and hold no data, so they are safe to share.
    """
    cache_by_context: WeakKeyDictionary[SparkContext, dict] = WeakKeyDictionary()

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        if kwargs or any(isinstance(arg, Column) for arg in args):
            return build(*args, **kwargs)
        cache = cache_by_context.setdefault(get_active_spark_context(), {})
        if args not in cache:
            cache[args] = build(*args)
        return cache[args]

    return wrapper


def evaluate_once(value: Column) -> Column:
    """Wrap a value in a single-row generator, as an optimization barrier for ``withColumn``.

    Spark inlines an ordinary column's expression into every filter on it. Whole-stage codegen also
    fuses a chain of projections and joins into one method, which the JVM won't JIT-compile once
    it exceeds 8,000 bytes. Neither optimization crosses a generator.
    """
    return explode(array(value))


def constant_lookup_sql(
    values: Iterable[float | None], index: str, data_type: str = "int"
) -> str:
    """Build SQL that indexes an array of constants, sent as one string and parsed only once."""
    return f"get(try_cast(split('{','.join(map(str, values))}', ',') as array<{data_type}>), {index})"
