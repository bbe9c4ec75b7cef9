"""Clean, store and analyse hospital discharge records with Spark."""
