"""A folder of landed tables: posts, raw_fetches, lexicon and stop_words as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furorscope.plans.runlog import is_folder
from furorscope.schema import POSTS, RAW_FETCHES
from furorscope.sources.posts import read_posts
from furorscope.sources.raw_fetches import read_raw_fetches
from furorscope.sources.wordlists import read_lexicon, read_stop_words


@dataclass
class Landing:
    spark: SparkSession
    base: str

    def _path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def posts(self) -> DataFrame:
        return read_posts(self.spark, self._path("posts"))

    def raw_fetches(self) -> DataFrame:
        return read_raw_fetches(self.spark, self._path("raw_fetches"))

    def posts_stream(self, batch_bytes: int | None = None) -> DataFrame:
        """The posts as a stream of their files, by default all that have landed in one micro-batch."""
        return self._stream("posts", POSTS, batch_bytes)

    def raw_fetches_stream(self) -> DataFrame:
        """The raw lines as a stream of their files."""
        return self._stream("raw_fetches", RAW_FETCHES)

    def _stream(self, name: str, schema: StructType, batch_bytes: int | None = None) -> DataFrame:
        """Streams read folders, so a table of one file is picked from its own."""
        stream, path = self.spark.readStream.schema(schema), self._path(name)
        if batch_bytes:
            stream = stream.option("maxBytesPerTrigger", batch_bytes)
        if is_folder(self.spark, path):
            return stream.parquet(path)
        return stream.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(self.base)

    def lexicon(self) -> DataFrame:
        return read_lexicon(self.spark, self._path("lexicon"))

    def stop_words(self) -> DataFrame:
        return read_stop_words(self.spark, self._path("stop_words"))
