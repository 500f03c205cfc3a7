"""galeframe: hourly wind observations, forecasts and forecast-store analytics on Spark.

Every public function takes and returns lazy DataFrames (operators) or takes a
SparkSession and a folder of tables (jobs in ``galeframe.plans``).  Nothing is
collected to the driver except model-sized state such as blend weights.
"""

__version__ = "0.1.0"
