"""Utilities for keeping a long-running application within its container memory limit."""

from __future__ import annotations

import ctypes
import gc
import sys
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


def release_unused_memory(spark: SparkSession) -> None:
    """Release memory freed by this process and the driver JVM to the operating system.

    Allocators retain freed pages, so peak usage from model fitting or plan compilation would otherwise count
    against every later step. Memory in use is unaffected, and allocators that do not support trimming are skipped.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
    with suppress(Py4JError):
        trim_jvm_native_heap(spark)


def trim_jvm_native_heap(spark: SparkSession) -> str:
    """Run the equivalent of `jcmd <pid> System.trim_native_heap` and return its output. Not all JVMs support it."""
    jvm = spark._jvm
    arguments = jvm.java.util.ArrayList(
        [None, "systemTrimNativeHeap", None, None]
    ).toArray()
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    # Py4J cannot access the implementing class, so look up the method on the public interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    return invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )
