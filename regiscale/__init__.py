"""Regional statistics at every level of a region hierarchy, computed with Spark.

``regiscale.jobs`` lists the runnable jobs. They are assembled in ``plans`` and ``streaming`` from the DataFrame
transformations in ``operators`` and ``learning``; ``sources`` handles all I/O.
"""

__version__ = "0.2.0"
