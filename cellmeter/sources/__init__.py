"""Usage data sources: the topic, the hourly archive and directories of exported tables."""
