"""TextCleaner: the text cleaner as an ML pipeline stage that saves with its lexicons."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from labelwise.functions import text


class TextCleaner(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds ``outputCol`` = ``clean_text(inputCol)``.

    The lexicons are stage parameters (JSON lists of pairs), so a saved
    pipeline reloads with exactly the lexicons it was fitted with.
    """

    slang = Param(
        Params._dummy(),
        "slang",
        "JSON list of [term, expansion] pairs; later pairs win",
        typeConverter=TypeConverters.toString,
    )
    emoticons = Param(
        Params._dummy(),
        "emoticons",
        "JSON list of [pattern, name] pairs in the order they apply",
        typeConverter=TypeConverters.toString,
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCol: str = "text",
        outputCol: str = "text_clean",
        slang: str = "[]",
        emoticons: str = "[]",
    ):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="text_clean", slang="[]", emoticons="[]")
        self._set(**self._input_kwargs)

    @classmethod
    def with_lexicons(
        cls,
        slang: Sequence[tuple[str, str]],
        emoticons: Sequence[tuple[str, str]],
        inputCol: str = "text",
        outputCol: str = "text_clean",
    ) -> "TextCleaner":
        return cls(
            inputCol=inputCol,
            outputCol=outputCol,
            slang=json.dumps([list(p) for p in slang], ensure_ascii=False),
            emoticons=json.dumps([list(p) for p in emoticons], ensure_ascii=False),
        )

    def slang_pairs(self) -> list[tuple[str, str]]:
        return [tuple(p) for p in json.loads(self.getOrDefault(self.slang))]

    def emoticon_pairs(self) -> list[tuple[str, str]]:
        return [tuple(p) for p in json.loads(self.getOrDefault(self.emoticons))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(),
            text.clean_text(self.getInputCol(), self.slang_pairs(), self.emoticon_pairs()),
        )
