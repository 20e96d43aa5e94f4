"""flowsmith: packet logs to flow records on Apache Spark.

Sensors write one text line per captured packet.  flowsmith loads those lines,
turns the valid ones into packets, groups packets into directional flows
(source address and port to destination address and port) and exports flow
records when a flow goes idle or when a set number of distinct flows is
waiting.  Around that core sit windowed counts, ordered samples, keyed batch
sinks, catalogue reports and approximate sketches, each in batch and, where it
makes sense, as a Structured Streaming job.

Everything is a DataFrame transformation: operators take and return
DataFrames, jobs compose operators and write their outputs.
"""

__version__ = "0.1.0"
