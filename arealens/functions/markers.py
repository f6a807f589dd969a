"""Map marker text and colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five evenly spaced colours of the rainbow colour map, from violet to red.
RAINBOW_5 = ["#8000ff", "#00b5eb", "#80ffb4", "#ffb360", "#ff0000"]


def marker_label(area_id: Column, cluster: Column) -> Column:
    """Popup text ``'<area_id> Cluster <cluster>'``; null when the cluster is null."""
    return F.concat(area_id.cast("string"), F.lit(" Cluster "), cluster.cast("string"))


def cluster_colour(cluster: Column, palette: list[str] | None = None) -> Column:
    """Palette entry at ``(cluster - 1) mod k``, so cluster 0 takes the last colour."""
    colours = palette or RAINBOW_5
    k = len(colours)
    pick = F.element_at(F.array(*[F.lit(c) for c in colours]), (F.pmod(cluster - 1, F.lit(k)) + 1).cast("int"))
    return F.when(cluster.isNotNull(), pick)
