"""Sources and sinks: topics, schema registry, lake, staging and databases."""
