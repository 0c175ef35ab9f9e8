"""The mart's twelve tables and the jobs that build and maintain them."""
