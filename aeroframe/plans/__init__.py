"""Jobs: each public function takes a session and a folder of tables and returns a DataFrame."""
