"""Road land-acquisition compensation on Spark.

Given road centre lines with widths and the registers of fields, ponds, houses and their owners,
the package builds the road corridor, finds and clips the affected property with grid-partitioned
spatial joins, prices every asset with its household allowance, reports register rows with broken
references, and totals what each household is owed. Every operator is a DataFrame -> DataFrame
function; geometry math runs in the JVM through JTS.
"""

from landtake.config import AssessmentConfig
from landtake.sources.tables import Inputs, load_inputs

__all__ = ["AssessmentConfig", "Inputs", "load_inputs"]
