-- uses: build_graph
SELECT sum(stored_count)::BIGINT AS node_count FROM build_graph WHERE kind = 'vertex'
