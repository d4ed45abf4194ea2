"""The six business reports published by the analysis job."""
