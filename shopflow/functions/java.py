"""Aggregates written in Java, registered by name for use in SQL.

Python can't define an aggregate with a merge step. Their sources lie beside this module
and are compiled by the JDK that Spark runs on when they are first registered.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

AGGREGATES = {"mean_amount": "MeanAmount"}


def _build(spark: SparkSession, class_name: str) -> str:
    """Compile a class into a JAR of its own and return its path."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    if jvm.javax.tools.ToolProvider.getSystemJavaCompiler() is None:
        raise RuntimeError(f"Spark's driver has to run on a JDK to compile {class_name}")
    folder = tempfile.mkdtemp(prefix="shopflow-java-")
    source = os.path.join(folder, f"{class_name}.java")
    with open(source, "w", encoding="utf-8") as file:
        file.write(__loader__.get_data(os.path.join(os.path.dirname(__file__), f"{class_name}.java")).decode())
    options = ["-XDsuppressNotes", "-d", folder, "-cp", jvm.java.lang.System.getProperty("java.class.path"), source]
    arguments = gateway.new_array(jvm.java.lang.String, len(options))
    for i, option in enumerate(options):
        arguments[i] = option
    if jvm.com.sun.tools.javac.Main.compile(arguments):
        raise RuntimeError(f"{class_name} doesn't compile")
    jar = os.path.join(folder, f"{class_name}.jar")
    with zipfile.ZipFile(jar, "w") as archive:
        archive.write(os.path.join(folder, f"{class_name}.class"), f"{class_name}.class")
    return jar


_jars: dict[tuple[str, str], str] = {}


def register_aggregate(spark: SparkSession, name: str) -> None:
    """Make an aggregate callable from SQL under its name."""
    class_name = AGGREGATES[name]
    key = spark.sparkContext.applicationId, class_name
    if key not in _jars:
        _jars[key] = _build(spark, class_name)
    spark.sql(f"ADD JAR '{_jars[key]}'")
    spark.udf.registerJavaUDAF(name, class_name)
