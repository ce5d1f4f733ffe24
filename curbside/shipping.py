"""Distribute this library to executors so it does not need to be installed on them."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from curbside.sources.filesystem import Location
from curbside.sources.scratch import new_scratch_path


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this library and register it with `addPyFile` so the session's Python tasks can import it."""
    package_dir = Path(__file__).resolve().parent
    if not package_dir.is_dir():
        return  # Imported from an archive that `--py-files` has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_location = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
    zip_location.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.qualified_uri)
