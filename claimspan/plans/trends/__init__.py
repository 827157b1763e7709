"""Jobs for weekly claimant trends: reports, peaks, chart data and fast estimates."""
