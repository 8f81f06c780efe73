"""Model definitions (staging, intermediate, star, marts, reports, quality) and the stored builds."""
