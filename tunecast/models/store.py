"""Fitted-model store: fit once per input version, load everywhere else.

A model is stored under the shared work folder, keyed by what it was fitted on:
the model kind, its parameters, this package's version and a fingerprint of each
input table (path, length and modification time of each of its files). Scoring jobs started later, or other jobs needing the same model, load it
instead of fitting again; new data or new parameters give a new key. A model is
written to a staging folder and renamed into place, so readers never see half a
model.
"""

from __future__ import annotations

import functools
import hashlib
import json
import pathlib
import uuid
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import SparkSession

from tunecast import __version__
from tunecast.session import shared_root

M = TypeVar("M")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_fingerprint(spark: SparkSession, path: str) -> list:
    """Path, length and modification time of every file of a table."""
    fs, hpath = _fs(spark, path)
    files = fs.listFiles(hpath, True) if fs.getFileStatus(hpath).isDirectory() else None
    found = []
    while files is not None and files.hasNext():
        status = files.next()
        found.append([status.getPath().toString(), status.getLen(), status.getModificationTime()])
    if files is None:
        status = fs.getFileStatus(hpath)
        found.append([status.getPath().toString(), status.getLen(), status.getModificationTime()])
    return sorted(found)


# Optional session setting that separates the models of independent runs.
SCOPE_CONF = "spark.tunecast.modelStore.scope"


@functools.lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of this package's source, so changed fitting code never loads old models."""
    root = pathlib.Path(__file__).resolve().parents[1]
    h = hashlib.sha1(__version__.encode())
    for path in sorted(root.rglob("*.py")):
        h.update(path.relative_to(root).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()


def model_key(spark: SparkSession, kind: str, params: dict, inputs: Sequence[str]) -> str:
    material = json.dumps({"kind": kind, "params": params, "code": code_digest(),
                           "scope": spark.conf.get(SCOPE_CONF, ""),
                           "inputs": [table_fingerprint(spark, p) for p in inputs]}, sort_keys=True, default=str)
    return hashlib.sha1(material.encode()).hexdigest()


def load_or_fit(spark: SparkSession, kind: str, params: dict, inputs: Sequence[str], fit: Callable[[], M],
                save: Callable[[M, str], None], load: Callable[[str], M]) -> M:
    """The stored model for these inputs and parameters, fitting and storing it if absent."""
    [model] = load_or_fit_many(spark, kind, [params], inputs, lambda missing: [fit()], save, load)
    return model


def load_or_fit_many(spark: SparkSession, kind: str, params_list: Sequence[dict], inputs: Sequence[str],
                     fit_many: Callable[[list[int]], list[M]], save: Callable[[M, str], None],
                     load: Callable[[str], M]) -> list[M]:
    """Several models of one kind: stored ones are loaded, the missing ones fitted together.

    ``fit_many`` gets the indices (into ``params_list``) of the models to fit and
    returns them in that order, so one pass over the data can fit them all.
    """
    folders = [f"{shared_root(spark)}/tunecast/models/{kind}/{model_key(spark, kind, p, inputs)}" for p in params_list]
    fs, _ = _fs(spark, folders[0])
    models: list = [None] * len(params_list)
    missing = []
    for i, folder in enumerate(folders):
        if fs.exists(_fs(spark, folder)[1]):
            models[i] = load(folder)
        else:
            missing.append(i)
    if missing:
        for i, model in zip(missing, fit_many(missing)):
            staging = f"{folders[i]}.staging-{uuid.uuid4().hex}"
            save(model, staging)
            final = _fs(spark, folders[i])[1]
            if not fs.rename(_fs(spark, staging)[1], final) and not fs.exists(final):
                raise RuntimeError(f"could not publish model to {folders[i]}")
            models[i] = model
    return models
