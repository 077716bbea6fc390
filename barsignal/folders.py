"""Where jobs put their tables, on any file system that Spark can reach.

Nothing here overwrites stored data: every write goes to a path that doesn't exist yet. The only
things ever removed are folders that this process named and created itself.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from barsignal.functions.sql import project

_scratch_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``, with its file system's scheme.

    Only a local session may leave it unset. It then gets a temporary folder until Python exits.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not urlsplit(configured).scheme:
        file_system, path = _hadoop_path(spark, configured)
        configured = file_system.makeQualified(path).toString()
    if known := configured or context.getCheckpointDir():
        return known.rstrip("/")
    if context.master != "local" and not context.master.startswith(
        ("local[", "local-cluster[")
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temporary = tempfile.mkdtemp(prefix="barsignal-")
    atexit.register(shutil.rmtree, temporary, ignore_errors=True)
    context.setCheckpointDir(temporary)
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder, below one that can expire once this application has ended."""
    return f"{shared_folder(spark)}/barsignal/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A ``new_folder`` that is removed when the enclosing ``scratch_scope`` ends, if there is one."""
    folder = new_temp_path(spark, purpose)
    if scope := _scratch_exit_stack.get():
        file_system, just_named = _hadoop_path(spark, folder)
        scope.callback(file_system.delete, just_named, True)
    return folder


def new_path_with_cleanup(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable[..., None]]:
    """An unused path in a folder, and a function that removes it again, or just a named child of it."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def remove(child: str = "") -> None:
        file_system, path = _hadoop_path(spark, f"{folder}/{child}")
        file_system.delete(path, True)

    return folder, remove


def write(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write the rows as a new Parquet table, which a ``_SUCCESS`` file marks as complete. Fails if the path exists."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(path, mode="errorifexists", partitionBy=list(partition_by) or None)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write one small new file. Fails if the path exists."""
    file_system, path = _hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as output:
        output.write(content)


def write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """``write`` the rows and return the stored table."""
    write(df, path, partition_by)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    return project(table, *df.columns) if partition_by else table


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute the rows once, into a scratch table in the shared folder that outlives any executor."""
    return write_and_reload(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch tables and folders made within a block or function, once it ends.

    It suits work whose results are stored elsewhere by then, such as a batch of a stream.
    """
    with ExitStack() as scope:
        scope.callback(_scratch_exit_stack.reset, _scratch_exit_stack.set(scope))
        yield


def storing_result[**Arguments](
    function: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Make a function store the rows that it returns, so that its scratch tables can go at once.

    The result itself is scratch of the caller's ``scratch_scope``, and stays if there is none.
    """

    @wraps(function)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        callers_context = copy_context()
        with scratch_scope():
            return callers_context.run(
                materialize, function(*args, **kwargs), function.__name__.strip("_")
            )

    return run


def children(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, sorted; none if the folder doesn't exist."""
    file_system, path = _hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def _hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
