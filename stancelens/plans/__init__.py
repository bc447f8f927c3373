"""Query plans: each public function builds one report as a lazy DataFrame."""
