"""Layer definitions, refresh jobs and the job for each query."""
