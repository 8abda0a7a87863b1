"""Document writers: a report as a JSON array of objects or as an XML document."""
