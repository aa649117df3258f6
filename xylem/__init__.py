"""xylem: tree-ring and climate analytics as Spark DataFrame jobs.

The package turns stored tree-ring archive files into validated measurement
tables, builds and maintains a site catalogue, assigns sites to regions with
polygon joins, profiles ring-width series and computes climate indicators
(growing degree days, monthly temperature and precipitation) from gridded
weather data.  Every operator takes and returns DataFrames so that Catalyst
plans the work and Spark distributes it.
"""

__version__ = "0.1.0"
