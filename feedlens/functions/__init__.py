"""Column expressions that run in the JVM and are independent of the session time zone.

String arguments are column names or SQL expressions. Formulas are written as SQL strings, which
stay close to the mathematical notation and need one Py4J call instead of hundreds.
"""
