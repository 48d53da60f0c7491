"""The record checks stay in methods that the JVM compiles; longer ones run many times slower."""

import re

from handin.operators.intake import Intake

#: Bytes of code beyond which the JVM leaves a method uncompiled.
LONGEST_COMPILED = 8000


def test_record_methods_are_compiled(spark, small_dir, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # The generated code is shown for a fixed plan only.
    try:
        Intake(spark, small_dir).records.select("upload_id", "reason", "column", "row_hash").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= LONGEST_COMPILED
